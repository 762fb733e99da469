WITH alerts AS (
    SELECT count(*) FILTER (severity = 'critical') AS critical, count(*) FILTER (severity = 'high') AS high,
        count(*) FILTER (severity = 'medium') AS medium, count(*) AS alerts_total,
        coalesce(list(source_id ORDER BY position) FILTER (severity = 'critical' AND position <= 3), [])
            AS top_critical,
        count(*) FILTER (severity = 'critical' AND position > 3) AS more_critical
    FROM ${active_alerts}
)
SELECT store.*, (SELECT count(*) FROM etl_runs WHERE started_at >= TIMESTAMP '2026-02-28') AS runs_last_24h, alerts.*
FROM ${store_totals} AS store POSITIONAL JOIN alerts
