WITH latest AS (
    SELECT *, ${threshold_class} AS predicted_class
    FROM xray_scores
    WHERE split IS NULL AND ${has_probabilities}
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY predicted_at DESC, score_id DESC) = 1
)
SELECT external_id, position, object_key, false AS matched, predicted_class, p_covid, predicted_at, model_version,
    decision_rule
FROM ${stored_radiographs} ANTI JOIN latest USING (object_key)
UNION ALL
SELECT external_id, position, object_key, true, latest.predicted_class, latest.p_covid, latest.predicted_at,
    latest.model_version, 'covid_threshold_0.35'
FROM ${stored_radiographs} JOIN latest USING (object_key)
