SELECT split_part(path, '_', 1) || '/' || path AS object_key, split_part(path, '_', 1) AS patient_external_id,
    path AS original_filename, octet_length(content) AS file_size_bytes
FROM image_files
WHERE regexp_full_match(path, 'HOSP-[0-9]{6,}_[^/]*\.[pP][nN][gG]') AND starts_with(hex(content), '89504E470D0A1A0A')
