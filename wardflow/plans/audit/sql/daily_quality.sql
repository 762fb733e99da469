SELECT recorded_at::DATE AS day, dimension, snapshot_id, total, valid, rejected, rejection_rate,
    count(*) OVER (PARTITION BY day, dimension) AS n_snapshots
FROM quality_snapshots
QUALIFY row_number() OVER (PARTITION BY day, dimension ORDER BY recorded_at DESC, snapshot_id) = 1
