SELECT *, rejected * 10 > total AS would_alert
FROM ${quality_summary}
