SELECT patient_external_id || '/' AS prefix, count(*) AS n_objects, sum(file_size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified_at, list(object_key ORDER BY object_key) AS object_keys
FROM ${image_ingest} JOIN image_files ON path = original_filename
GROUP BY 1
