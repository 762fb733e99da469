SELECT ${diagnosis_category} AS diagnosis_category, count(*) AS n_admissions, count(*) / sum(count(*)) OVER () AS share
FROM ${stored_admissions}
GROUP BY 1
