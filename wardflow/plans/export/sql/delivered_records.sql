WITH patient_rows AS (FROM ${read_patient_files}),
admission_rows AS (FROM ${read_admission_files}),
patients AS (FROM ${validate_patients}),
admissions AS (FROM ${validate_admissions}),
known AS (SELECT DISTINCT drop_id, external_id FROM patients WHERE rejection_reason IS NULL),
passing AS (
    SELECT DISTINCT drop_id, patient_external_id AS external_id, admission_date, trim(department, ' ')
    FROM admissions
    WHERE rejection_reason IS NULL
)
SELECT drop_id, 'patients' AS dimension, external_id, true AS is_valid FROM known
UNION ALL
SELECT drop_id, 'patients', external_id, false FROM patients WHERE rejection_reason IS NOT NULL
UNION ALL
SELECT drop_id, 'admissions', patient_external_id, false FROM admissions WHERE rejection_reason IS NOT NULL
UNION ALL
SELECT drop_id, 'admissions', external_id, known.external_id IS NOT NULL
FROM passing LEFT JOIN known USING (drop_id, external_id)
