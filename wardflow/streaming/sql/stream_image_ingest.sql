WITH files AS (
    SELECT patient_external_id AS external_id, count(*) AS n_files, sum(file_size_bytes)::BIGINT AS total_bytes
    FROM ${image_ingest}
    GROUP BY 1
),
lists AS (SELECT external_id, count(*) FILTER (is_new) AS added, count(*) AS held FROM ${attach_radiographs} GROUP BY 1)
SELECT external_id AS patient_external_id, n_files, total_bytes,
    external_id IN (SELECT external_id FROM patient_docs) AS has_document,
    coalesce(added, 0) AS n_added, coalesce(held, 0) AS n_radiographies
FROM files LEFT JOIN lists USING (external_id)
