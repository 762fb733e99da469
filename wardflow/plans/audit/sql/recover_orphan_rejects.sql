WITH parsed AS (
    SELECT try_cast(raw_data AS JSON) AS raw, created_at
    FROM rejected_records
    WHERE rejection_reason = 'orphan patient_external_id'
),
orphans AS (
    SELECT raw ->> 'patient_external_id' AS patient_external_id, raw ->> 'admission_date' AS admission_date,
        raw ->> 'department' AS department, count(*) AS times_rejected, min(created_at) AS first_rejected_at
    FROM parsed
    WHERE json_type(raw, ['$.patient_external_id', '$.admission_date', '$.department'])
        = ['VARCHAR', 'VARCHAR', 'VARCHAR']
    GROUP BY 1, 2, 3
)
SELECT *,
    CASE
        WHEN patient_external_id NOT IN (SELECT external_id FROM patient_docs) THEN 'still orphan'
        WHEN EXISTS (
            FROM ${stored_admissions} AS stored
            WHERE stored.external_id = orphans.patient_external_id
                AND stored.admission_date = orphans.admission_date AND stored.department = orphans.department
        ) THEN 'already stored'
        ELSE 'recoverable'
    END AS state
FROM orphans
