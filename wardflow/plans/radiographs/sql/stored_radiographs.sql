WITH elements AS (
    SELECT external_id, position::INT AS position, radiograph.*
    FROM (
        SELECT external_id, unnest(radiographies) AS radiograph, generate_subscripts(radiographies, 1) AS position
        FROM patient_docs
    )
)
SELECT * EXCLUDE (classification), classification IS NOT NULL AS classified, classification.*
FROM elements
