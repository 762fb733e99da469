SELECT external_id, position, object_key, predicted_class AS old_class, ${threshold_class} AS new_class,
    old_class IS DISTINCT FROM new_class AS changed
FROM ${stored_radiographs}
WHERE classified AND (decision_rule IS NULL OR decision_rule = 'legacy_argmax') AND ${has_probabilities}
