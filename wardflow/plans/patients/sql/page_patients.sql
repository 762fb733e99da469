SELECT row_number() OVER (ORDER BY external_id) AS position, external_id, name, gender,
    coalesce(len(admissions), 0) AS n_admissions, count(*) OVER () AS total, (total + 49) // 50 AS last_page
FROM patient_docs
QUALIFY position BETWEEN 101 AND 150
