SELECT date_trunc('hour', created_at) AS hour_start, severity, count(*) AS n_alerts, max(created_at) AS last_alert_at
FROM ${all_alerts}
GROUP BY 1, 2
