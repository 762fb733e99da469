SELECT external_id,
    CASE
        WHEN stored.external_id IS NULL THEN 'inserted'
        WHEN sent.external_id IS NULL THEN 'untouched'
        ELSE 'updated'
    END AS action,
    coalesce(sent.n_admissions, len(stored.admissions), 0) AS n_admissions,
    CASE action
        WHEN 'untouched' THEN list_max([admission.admission_date FOR admission IN stored.admissions])
        ELSE sent.last_admission
    END AS last_admission,
    coalesce(len(radiographies), 0) AS n_radiographies,
    triage IS NOT NULL AS has_triage,
    coalesce(created_at, TIMESTAMP '2026-03-01') AS created_at,
    CASE action WHEN 'untouched' THEN updated_at ELSE TIMESTAMP '2026-03-01' END AS updated_at
FROM patient_docs AS stored FULL JOIN ${build_patient_documents} AS sent USING (external_id)
