SELECT drop_id, file_name AS source_file,
    nullif(fields[list_position(header, 'external_id')], '') AS external_id,
    nullif(fields[list_position(header, 'name')], '') AS name,
    nullif(fields[list_position(header, 'birth_date')], '') AS birth_date,
    nullif(fields[list_position(header, 'gender')], '') AS gender,
    nullif(fields[list_position(header, 'blood_type')], '') AS blood_type
FROM (
    SELECT drop_id, file_name, header, unnest(records) AS fields
    FROM ${delivered_files}
    WHERE file_name = 'patients.csv' AND missing_columns = []
)
