WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY external_id, admission_date NULLS FIRST, position) AS n
    FROM ${stored_admissions}
)
SELECT n AS position, (n + 499) // 500 AS page, external_id, admission_date, discharge_date, department,
    diagnosis_code, status, count(*) OVER () AS total
FROM numbered
