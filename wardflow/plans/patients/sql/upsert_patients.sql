WITH updates AS (
    FROM patient_rows
    WHERE regexp_full_match(external_id, 'HOSP-[0-9]{6,}')
    QUALIFY row_number() OVER (
        PARTITION BY external_id
        ORDER BY name NULLS FIRST, birth_date NULLS FIRST, gender NULLS FIRST, blood_type NULLS FIRST
    ) = 1
)
SELECT external_id, CASE WHEN created_at IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    updates.name, updates.birth_date, updates.gender, updates.blood_type,
    coalesce(len(admissions), 0) AS n_admissions, coalesce(len(radiographies), 0) AS n_radiographies,
    coalesce(created_at, TIMESTAMP '2026-03-01') AS created_at, TIMESTAMP '2026-03-01' AS updated_at
FROM updates LEFT JOIN patient_docs USING (external_id)
UNION ALL
SELECT external_id, 'untouched', name, birth_date, gender, blood_type,
    coalesce(len(admissions), 0), coalesce(len(radiographies), 0), created_at, updated_at
FROM patient_docs ANTI JOIN updates USING (external_id)
