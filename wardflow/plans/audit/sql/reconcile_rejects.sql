WITH quarantined AS (
    SELECT run_id, regexp_replace(source_file, '\.csv$', '') AS dimension, count(*) AS n_stored,
        count(*) FILTER (rejection_reason = 'orphan patient_external_id') AS n_orphans
    FROM rejected_records
    GROUP BY 1, 2
),
summarised AS (
    SELECT run_id, dimension, first(rejected ORDER BY recorded_at DESC, snapshot_id) AS reported
    FROM quality_snapshots
    GROUP BY 1, 2
)
SELECT run_id, dimension, coalesce(n_stored, 0) AS stored, coalesce(n_orphans, 0) AS orphans, reported,
    status AS run_status, coalesce(reported >= orphans, false) AS orphans_covered,
    coalesce(reported = stored, false) AS counts_match
FROM (FROM quarantined FULL JOIN summarised USING (run_id, dimension)) LEFT JOIN etl_runs USING (run_id)
