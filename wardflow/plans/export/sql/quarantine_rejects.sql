WITH patients AS (FROM ${validate_patients} WHERE rejection_reason IS NOT NULL),
admissions AS (FROM ${validate_admissions} WHERE rejection_reason IS NOT NULL),
orphans AS (
    FROM ${clean_admissions} SEMI JOIN ${orphan_admissions} USING (patient_external_id, admission_date, department)
)
SELECT 'patients.csv' AS source_file, rejection_reason, external_id AS patient_id, birth_date AS record_date,
    to_json(struct_pack(external_id, name, birth_date, gender, blood_type, _source_file := 'patients.csv'))::VARCHAR
        AS raw_data
FROM patients
UNION ALL
SELECT 'admissions.csv', rejection_reason, patient_external_id, admission_date,
    to_json(struct_pack(
        patient_external_id, admission_date, discharge_date, department, diagnosis_code, diagnosis_description, status,
        _source_file := 'admissions.csv'
    ))::VARCHAR
FROM admissions
UNION ALL
SELECT 'admissions.csv', 'orphan patient_external_id', patient_external_id, admission_date,
    to_json(struct_pack(
        patient_external_id, admission_date, discharge_date, department, diagnosis_code, diagnosis_description, status,
        diagnosis_category := ${diagnosis_category}, _source_file := 'admissions.csv'
    ))::VARCHAR
FROM orphans
