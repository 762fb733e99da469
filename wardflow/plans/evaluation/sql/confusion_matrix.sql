SELECT model_version, split, label AS true_class,
    count(*) FILTER (cases.true_class = label AND decision = 'Normal') AS as_normal,
    count(*) FILTER (cases.true_class = label AND decision = 'Pneumonia') AS as_pneumonia,
    count(*) FILTER (cases.true_class = label AND decision = 'COVID-19') AS as_covid,
    count(*) FILTER (cases.true_class = label) AS support,
    count(*) FILTER (cases.true_class = label AND decision <> label) AS missed
FROM (SELECT *, unnest(['Normal', 'Pneumonia', 'COVID-19']) AS label FROM ${case_decisions}) AS cases
WHERE threshold_pct = 35
GROUP BY 1, 2, label
