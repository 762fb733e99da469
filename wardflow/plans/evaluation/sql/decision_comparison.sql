WITH long AS (
    SELECT model_version, threshold_pct, unnest(['accuracy', 'macro_f1', 'precision', 'recall']) AS metric,
        unnest(['all', 'all', label, label]) AS label, unnest([accuracy, macro_f1, "precision", recall]) AS value
    FROM ${class_metrics}
    WHERE split = 'test'
)
SELECT model_version, metric, label, max(value) FILTER (threshold_pct = 0) AS argmax_value,
    max(value) FILTER (threshold_pct = 35) AS rule_value, rule_value - argmax_value AS delta
FROM long
GROUP BY 1, 2, 3
