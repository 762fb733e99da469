-- One row per case and threshold in percent; threshold 0 stands for argmax.
WITH cases AS (
    FROM xray_scores
    WHERE split IN ('val', 'test') AND true_class IN ('Normal', 'Pneumonia', 'COVID-19') AND ${has_probabilities}
    QUALIFY row_number() OVER (
        PARTITION BY model_version, split, object_key ORDER BY predicted_at DESC, score_id DESC
    ) = 1
)
SELECT model_version, split, threshold_pct, true_class, p_covid,
    CASE
        WHEN threshold_pct = 0 THEN ${argmax_class}
        WHEN p_covid >= threshold_pct / 100 THEN 'COVID-19'
        WHEN p_normal >= p_pneumonia THEN 'Normal'
        ELSE 'Pneumonia'
    END AS decision
FROM (SELECT *, unnest([0, 20, 25, 30, 35, 40, 45, 50]) AS threshold_pct FROM cases)
