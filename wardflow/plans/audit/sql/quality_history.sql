SELECT snapshot_id, dimension, recorded_at, rejection_rate, row_number() OVER history AS position,
    (position + 49) // 50 AS page, count(*) OVER (PARTITION BY dimension) AS history_total,
    lead(rejection_rate) OVER history AS previous_rate
FROM quality_snapshots
WINDOW history AS (PARTITION BY dimension ORDER BY recorded_at DESC, snapshot_id)
