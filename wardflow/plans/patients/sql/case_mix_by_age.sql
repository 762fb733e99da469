WITH admissions AS (
    SELECT *, ${diagnosis_category} AS diagnosis_category, ${age_on_reporting_day} AS age,
        CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band
    FROM ${stored_admissions}
)
SELECT age_band, gender, diagnosis_category, count(*) AS n_admissions, count(DISTINCT external_id) AS n_patients,
    count(*) / sum(count(*)) OVER (PARTITION BY age_band, gender) AS share
FROM admissions
GROUP BY 1, 2, 3
