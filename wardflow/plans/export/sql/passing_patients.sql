SELECT * EXCLUDE (rejection_reason) REPLACE (trim(name, ' ') AS name)
FROM ${validate_patients}
WHERE rejection_reason IS NULL
