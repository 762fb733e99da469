SELECT admission_date, department, count(*) AS n_admissions
FROM ${accepted_admissions}
GROUP BY 1, 2
