SELECT * EXCLUDE (copies)
FROM ${clean_admissions}
WHERE patient_external_id IN (SELECT external_id FROM ${passing_patients})
