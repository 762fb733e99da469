SELECT 'patients' AS entity, external_id AS business_key, count(*) AS copies, count(DISTINCT patient) AS variants
FROM ${passing_patients} AS patient
GROUP BY 2
HAVING count(*) > 1
UNION ALL
SELECT 'admissions', patient_external_id || '|' || admission_date || '|' || department,
    count(*), count(DISTINCT admission)
FROM ${passing_admissions} AS admission
GROUP BY 2
HAVING count(*) > 1
