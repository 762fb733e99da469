SELECT drop_id, file_name AS source_file,
    nullif(fields[list_position(header, 'patient_external_id')], '') AS patient_external_id,
    nullif(fields[list_position(header, 'admission_date')], '') AS admission_date,
    nullif(fields[list_position(header, 'discharge_date')], '') AS discharge_date,
    nullif(fields[list_position(header, 'department')], '') AS department,
    nullif(fields[list_position(header, 'diagnosis_code')], '') AS diagnosis_code,
    nullif(fields[list_position(header, 'diagnosis_description')], '') AS diagnosis_description,
    nullif(fields[list_position(header, 'status')], '') AS status
FROM (
    SELECT drop_id, file_name, header, unnest(records) AS fields
    FROM ${delivered_files}
    WHERE file_name = 'admissions.csv' AND missing_columns = []
)
