WITH stored AS (SELECT object_key FROM ${stored_radiographs} WHERE object_key IS NOT NULL)
SELECT object_key, file_size_bytes,
    CASE
        WHEN original_filename IN (SELECT string_split(object_key, '/')[-1] FROM stored) THEN 'already there'
        ELSE 'upload'
    END AS action,
    object_key IN (FROM stored) AS key_stored
FROM ${image_ingest}
