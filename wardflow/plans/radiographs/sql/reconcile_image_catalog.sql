SELECT object_key,
    CASE
        WHEN count(external_id) = 0 THEN 'object only'
        WHEN count(patient_external_id) = 0 THEN 'document only'
        ELSE 'both'
    END AS state,
    count(DISTINCT external_id) AS n_owners, max(objects.file_size_bytes) AS object_bytes,
    max(stored.file_size_bytes) AS recorded_bytes
FROM ${image_ingest} AS objects FULL JOIN ${stored_radiographs} AS stored USING (object_key)
WHERE object_key IS NOT NULL
GROUP BY 1
