SELECT *,
    CASE
        WHEN NOT regexp_full_match(coalesce(external_id, ''), 'HOSP-[0-9]{6,}') THEN 'invalid external_id'
        WHEN replace(coalesce(name, ''), ' ', '') = '' THEN 'missing name'
        WHEN NOT regexp_full_match(coalesce(birth_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'invalid birth_date'
        WHEN coalesce(gender, '') NOT IN ('M', 'F', 'Other') THEN 'invalid gender'
        WHEN NOT regexp_full_match(coalesce(blood_type, ''), '(A|B|AB|O)[+-]') THEN 'invalid blood_type'
    END AS rejection_reason
FROM patient_rows
