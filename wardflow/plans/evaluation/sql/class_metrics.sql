WITH tallies AS (
    SELECT model_version, split, threshold_pct, label, count(*) AS n_cases,
        avg((true_class = decision)::INT) AS accuracy, count(*) FILTER (true_class = label) AS support,
        count(*) FILTER (decision = label) AS decided, count(*) FILTER (true_class = label AND decision = label) AS hits
    FROM (SELECT *, unnest(['Normal', 'Pneumonia', 'COVID-19']) AS label FROM ${case_decisions})
    GROUP BY 1, 2, 3, 4
),
rates AS (
    SELECT *, hits / greatest(decided, 1) AS "precision", hits / greatest(support, 1) AS recall,
        CASE WHEN hits = 0 THEN 0 ELSE 2 * "precision" * recall / ("precision" + recall) END AS f1
    FROM tallies
)
SELECT *, avg(f1) FILTER (support + decided > 0) OVER (PARTITION BY model_version, split, threshold_pct) AS macro_f1
FROM rates
