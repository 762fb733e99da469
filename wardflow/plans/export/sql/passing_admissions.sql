SELECT * EXCLUDE (rejection_reason) REPLACE (trim(department, ' ') AS department)
FROM ${validate_admissions}
WHERE rejection_reason IS NULL
