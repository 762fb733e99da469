SELECT snapshot_id, run_id, dimension, total, valid, rejected, rejection_rate, recorded_at
FROM quality_snapshots
WHERE run_id = (SELECT run_id FROM quality_snapshots ORDER BY recorded_at DESC, snapshot_id LIMIT 1)
