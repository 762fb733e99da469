SELECT *, count(*) OVER (PARTITION BY patient_external_id, admission_date, department) AS copies
FROM ${passing_admissions}
QUALIFY row_number() OVER (
    PARTITION BY patient_external_id, admission_date, department
    ORDER BY discharge_date NULLS FIRST, diagnosis_code NULLS FIRST, diagnosis_description NULLS FIRST, status
) = 1
