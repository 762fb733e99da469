WITH rules (level, rule_id) AS (
    SELECT 'grave',
        unnest(['spo2_lt_92', 'sbp_lt_90', 'fr_gt_30', 'fc_gt_130', 'alteracion_conciencia', 'dolor_toracico_fuerte'])
    UNION ALL
    SELECT 'medio', unnest(['spo2_92_94', 'temp_ge_39', 'fr_22_30', 'fc_110_130', 'anciano_riesgo_respiratorio'])
)
SELECT rule_id, level, '1.0' AS rules_version, count(score) AS hits, count(*) FILTER (score = 1) AS sole_hits
FROM rules LEFT JOIN (SELECT unnest(reasons) AS rule_id, score FROM ${triage_evaluate}) USING (rule_id)
GROUP BY 1, 2
