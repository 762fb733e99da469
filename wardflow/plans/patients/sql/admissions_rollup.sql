SELECT CASE grouping(department, diagnosis_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'department' ELSE 'total' END
        AS level,
    department, diagnosis_category, count(*) AS n_admissions, count(*) FILTER (status = 'admitted') AS n_admitted,
    count(DISTINCT external_id) AS n_patients
FROM (SELECT *, ${diagnosis_category} AS diagnosis_category FROM ${stored_admissions})
GROUP BY ROLLUP (department, diagnosis_category)
