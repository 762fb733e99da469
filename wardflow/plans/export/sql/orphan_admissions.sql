SELECT DISTINCT patient_external_id, admission_date, department,
    'orphan patient_external_id' AS rejection_reason,
    EXISTS (FROM patient_rows WHERE external_id = patient_external_id) AS patient_rejected
FROM ${passing_admissions}
WHERE patient_external_id NOT IN (SELECT external_id FROM ${passing_patients})
