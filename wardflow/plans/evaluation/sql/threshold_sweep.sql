SELECT * EXCLUDE (split)
FROM ${threshold_metrics}
WHERE split = 'val' AND threshold_pct > 0
