CASE
    WHEN coalesce(diagnosis_code, '') = '' THEN 'Unknown'
    WHEN starts_with(diagnosis_code, 'U07') THEN 'COVID-19'
    WHEN regexp_matches(diagnosis_code, '^J1[2-8]') THEN 'Pneumonia'
    ELSE 'Other'
END
