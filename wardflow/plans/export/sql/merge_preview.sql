SELECT action, count(*) AS n_documents, coalesce(sum(len(admissions)), 0)::BIGINT AS admissions_before,
    sum(n_admissions)::BIGINT AS admissions_after
FROM ${upsert_patient_documents} LEFT JOIN patient_docs USING (external_id)
GROUP BY 1
