WITH admission AS (SELECT *, ${diagnosis_category} AS diagnosis_category FROM ${accepted_admissions}),
lists AS (
    SELECT patient_external_id AS external_id,
        list(admission ORDER BY admission_date, discharge_date NULLS FIRST, department) AS admissions,
        min(admission_date) AS first_admission,
        max(admission_date) AS last_admission
    FROM admission
    GROUP BY 1
)
SELECT external_id, name, birth_date, gender, blood_type, ${age_on_reporting_day} AS age,
    coalesce(admissions, []) AS admissions, coalesce(len(admissions), 0) AS n_admissions,
    first_admission, last_admission
FROM ${clean_patients} LEFT JOIN lists USING (external_id)
