SELECT department, count(*) AS n_admissions, row_number() OVER (ORDER BY count(*) DESC, department) AS position
FROM ${accepted_admissions}
GROUP BY 1
