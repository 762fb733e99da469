SELECT row_number() OVER (ORDER BY urgency, created_at DESC, source_id, serial) AS position,
    type, severity, source_id, created_at, title, detail
FROM ${all_alerts}
WHERE created_at >= TIMESTAMP '2026-02-28'
