SELECT external_id, position, object_key, file_size_bytes, predicted_class, false AS is_new
FROM ${stored_radiographs}
UNION ALL
SELECT external_id,
    (coalesce(len(radiographies), 0) + row_number() OVER (PARTITION BY external_id ORDER BY object_key))::INT,
    object_key, file_size_bytes, NULL, true
FROM ${image_ingest}
JOIN patient_docs ON external_id = patient_external_id
ANTI JOIN ${stored_radiographs} USING (external_id, object_key)
