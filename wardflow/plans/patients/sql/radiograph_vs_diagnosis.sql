WITH admissions AS (
    SELECT external_id, position, ${real_admission_date} AS day, ${diagnosis_category} AS category
    FROM ${stored_admissions}
),
verdicts AS (
    SELECT model_version, predicted_class, coalesce(category, 'No admission') AS diagnosis_category
    FROM ${stored_radiographs} AS radiograph
    LEFT JOIN admissions ON admissions.external_id = radiograph.external_id AND day <= predicted_at::DATE
    WHERE predicted_class IS NOT NULL AND model_version IS NOT NULL AND predicted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY radiograph.external_id, radiograph.position ORDER BY day DESC, admissions.position
    ) = 1
)
SELECT *, count(*) AS n_radiographs,
    count(*) / sum(count(*)) OVER (PARTITION BY model_version, predicted_class) AS share
FROM verdicts
GROUP BY 1, 2, 3
