SELECT DISTINCT score_id, object_key,
    CASE WHEN ${has_probabilities} THEN ${threshold_class} END AS rule_class,
    CASE WHEN ${has_probabilities} THEN ${argmax_class} END AS argmax_class,
    rule_class <> argmax_class AS differs
FROM xray_scores
