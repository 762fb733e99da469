SELECT started_at AS happened_at, 'run' AS kind, run_id AS subject, status AS outcome
FROM etl_runs
UNION ALL
SELECT recorded_at, 'quality', run_id || ':' || dimension, rejected || ' of ' || total || ' rejected'
FROM quality_snapshots
UNION ALL
SELECT triage.triaged_at, 'triage', external_id, triage.level
FROM patient_docs
WHERE triage.triaged_at IS NOT NULL
