SELECT DISTINCT model_version, p_covid AS threshold,
    count(*) FILTER (true_class = 'COVID-19') OVER flagged AS true_positives,
    count(*) FILTER (true_class <> 'COVID-19') OVER flagged AS false_positives,
    true_positives / count(*) OVER flagged AS "precision",
    true_positives / greatest(count(*) FILTER (true_class = 'COVID-19') OVER model, 1) AS recall,
    false_positives / greatest(count(*) FILTER (true_class <> 'COVID-19') OVER model, 1) AS false_positive_rate
FROM ${case_decisions}
WHERE split = 'val' AND threshold_pct = 35
WINDOW model AS (PARTITION BY model_version), flagged AS (PARTITION BY model_version ORDER BY p_covid DESC)
