SELECT model_version, split, threshold_pct, max(n_cases) AS n_cases, max(accuracy) AS accuracy,
    max(macro_f1) AS macro_f1, max("precision") FILTER (label = 'COVID-19') AS covid_precision,
    max(recall) FILTER (label = 'COVID-19') AS covid_recall, max(recall) FILTER (label = 'Normal') AS normal_recall,
    max(recall) FILTER (label = 'Pneumonia') AS pneumonia_recall
FROM ${class_metrics}
GROUP BY 1, 2, 3
