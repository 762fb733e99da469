WITH events AS (
    SELECT started_at AS moment, run_id, status FROM etl_runs
    UNION ALL BY NAME
    SELECT recorded_at AS moment, snapshot_id, dimension, rejection_rate FROM quality_snapshots
    UNION ALL BY NAME
    SELECT triage.triaged_at AS moment, triage.level AS level FROM patient_docs WHERE triage.triaged_at IS NOT NULL
    UNION ALL BY NAME
    SELECT created_at AS moment, severity FROM ${all_alerts}
),
days AS (
    SELECT moment::DATE AS day, count(run_id) AS runs_in_day, count(*) FILTER (status = 'failed') AS failed_in_day,
        any_value(run_id ORDER BY moment DESC, run_id) AS last_run_id,
        first(rejection_rate ORDER BY moment DESC, snapshot_id) FILTER (dimension = 'patients') AS patients_rate,
        first(rejection_rate ORDER BY moment DESC, snapshot_id) FILTER (dimension = 'admissions') AS admissions_rate,
        count(*) FILTER (level = 'grave') AS grave, count(*) FILTER (level = 'medio') AS medio,
        count(*) FILTER (level = 'leve') AS leve, grave + medio + leve AS triage_total, count(severity) AS n_alerts
    FROM events
    GROUP BY 1
)
SELECT * EXCLUDE (totals), totals.*
FROM (SELECT *, (SELECT store FROM ${store_totals} AS store) AS totals FROM days)
