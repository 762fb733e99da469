SELECT day, row_number() OVER (PARTITION BY day ORDER BY urgency, created_at, source_id) AS line_no,
    coalesce(
        '- [' || upper(severity) || '] ' || title || ' (' || source || '#' || source_id || ')',
        '- Sin alertas en el dia'
    ) AS line
FROM ${daily_report} LEFT JOIN ${all_alerts} ON day = created_at::DATE
