SELECT row_number() OVER (ORDER BY priority, object_key, external_id, position) AS position,
    priority, object_key, external_id, file_size_bytes, classified
FROM (
    SELECT *, CASE left(object_key, 10) WHEN 'HOSP-PRES-' THEN 0 WHEN 'HOSP-DEMO-' THEN 1 ELSE 2 END AS priority
    FROM ${stored_radiographs}
)
WHERE object_key <> '' AND file_size_bytes >= 1024
