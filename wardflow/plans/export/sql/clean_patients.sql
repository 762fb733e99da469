SELECT *, count(*) OVER (PARTITION BY external_id) AS copies
FROM ${passing_patients}
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY name, birth_date, gender, blood_type) = 1
