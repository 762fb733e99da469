SELECT model_version, max(n_cases) AS n_cases, max(accuracy) AS accuracy, max(macro_f1) AS macro_f1,
    max(macro_f1) < 0.35 AS low_macro_f1,
    coalesce(list(label ORDER BY list_position(['Normal', 'Pneumonia', 'COVID-19'], label)) FILTER (recall = 0), [])
        AS zero_recall_classes,
    low_macro_f1 OR min(recall) = 0 AS degenerate
FROM ${class_metrics}
WHERE threshold_pct = 35 AND split = 'test'
GROUP BY 1
