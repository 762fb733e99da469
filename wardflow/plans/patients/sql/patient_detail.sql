WITH sections AS (
    SELECT 'patient' AS section, 0 AS position, external_id FROM patient_docs
    UNION ALL BY NAME
    SELECT 'admission' AS section, *, ${diagnosis_category} AS diagnosis_category FROM ${stored_admissions}
    UNION ALL BY NAME
    SELECT 'radiograph' AS section, * FROM ${stored_radiographs}
)
SELECT section, position, external_id, name, admission_date, discharge_date, department, status, diagnosis_category,
    object_key, file_size_bytes, predicted_class
FROM sections JOIN patient_docs USING (external_id)
WHERE external_id = 'HOSP-000000'
