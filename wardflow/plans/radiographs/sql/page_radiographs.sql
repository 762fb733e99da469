WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY object_key NULLS FIRST, external_id, position) AS n, count(*) OVER () AS total
    FROM ${stored_radiographs}
)
SELECT n AS position, object_key, external_id AS patient_external_id, original_filename, file_size_bytes,
    predicted_class, total
FROM numbered
WHERE n BETWEEN 26 AND 75
