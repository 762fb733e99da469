SELECT dimension, snapshot_id, run_id, total, valid, rejected, rejection_rate, recorded_at, hidden
FROM (SELECT *, count(*) FILTER (total <= 100) OVER (PARTITION BY dimension) AS hidden FROM quality_snapshots)
WHERE total > 100
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY recorded_at DESC, snapshot_id) = 1
