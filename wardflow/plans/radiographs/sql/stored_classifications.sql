WITH labelled AS (
    SELECT *, unnest(['Normal', 'Pneumonia', 'COVID-19']) AS label, unnest([1, 2, 3]) AS label_order,
        unnest([p_normal, p_pneumonia, p_covid]) AS probability,
        regexp_extract(
            ingested_at,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS iso
    FROM ${stored_radiographs}
    WHERE classified
)
SELECT external_id, position, label, probability,
    row_number() OVER (PARTITION BY external_id, position ORDER BY probability NULLS FIRST, label_order)::INT AS place,
    object_key, predicted_class, model_version, coalesce(decision_rule, 'legacy_argmax') AS decision_rule,
    try_cast(iso.clock AS TIMESTAMP) - to_minutes(coalesce(
        try_cast(iso.sign || '1' AS INT) * (try_cast(iso.hours AS INT) * 60 + try_cast(iso.minutes AS INT)), 0
    )) AS ingested_at
FROM labelled
