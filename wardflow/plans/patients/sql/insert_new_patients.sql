SELECT external_id, CASE WHEN created_at IS NULL THEN 'inserted' ELSE 'conflict' END AS outcome,
    patient_docs.name AS existing_name,
    coalesce(created_at, TIMESTAMP '2026-03-01') AS created_at,
    coalesce(updated_at, TIMESTAMP '2026-03-01') AS updated_at
FROM ${clean_patients} LEFT JOIN patient_docs USING (external_id)
