SELECT strftime(${real_admission_date}, '%Y-%m') AS month, count(*) AS n_admissions
FROM ${accepted_admissions}
GROUP BY 1
