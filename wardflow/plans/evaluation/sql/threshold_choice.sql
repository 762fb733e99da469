WITH metrics AS (FROM ${threshold_metrics}),
validation AS (FROM metrics WHERE split = 'val'),
choice AS (
    SELECT baseline.model_version, count(candidate.threshold_pct)::INT AS n_eligible,
        min(candidate.threshold_pct) AS threshold_pct
    FROM validation AS baseline
    LEFT JOIN validation AS candidate ON candidate.model_version = baseline.model_version
        AND round(candidate.macro_f1 - baseline.macro_f1, 13) > 0
        AND candidate.covid_precision > 0.75
        AND round(baseline.normal_recall - candidate.normal_recall, 13) < 0.05
    WHERE baseline.threshold_pct = 0
    GROUP BY 1
)
SELECT model_version, n_eligible, threshold_pct / 100 AS threshold, validation.covid_recall AS val_covid_recall,
    test.accuracy AS test_accuracy, test.macro_f1 AS test_macro_f1, test.covid_precision AS test_covid_precision,
    test.covid_recall AS test_covid_recall
FROM choice
LEFT JOIN validation USING (model_version, threshold_pct)
LEFT JOIN (FROM metrics WHERE split = 'test') AS test USING (model_version, threshold_pct)
