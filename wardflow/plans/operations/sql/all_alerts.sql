WITH words AS (
    SELECT MAP {
        'spo2_lt_92': 'saturacion de oxigeno inferior a 92',
        'sbp_lt_90': 'tension sistolica inferior a 90',
        'fr_gt_30': 'mas de 30 respiraciones por minuto',
        'fc_gt_130': 'mas de 130 latidos por minuto',
        'alteracion_conciencia': 'alteracion de conciencia',
        'dolor_toracico_fuerte': 'dolor toracico fuerte',
        'spo2_92_94': 'saturacion de oxigeno de 92 a 94',
        'temp_ge_39': 'fiebre de 39 grados o mas',
        'fr_22_30': 'de 22 a 30 respiraciones por minuto',
        'fc_110_130': 'de 110 a 130 latidos por minuto',
        'anciano_riesgo_respiratorio': 'edad de 70 o mas con fiebre, tos o disnea'
    } AS described, *
    FROM patient_docs
)
SELECT 1 AS urgency, 'triage_severe' AS type, 'critical' AS severity, 'patients.triage' AS source,
    external_id AS source_id, triage.triaged_at AS created_at, NULL::BIGINT AS serial, NULL::VARCHAR AS dataset,
    'Paciente triajeado como GRAVE' AS title,
    concat('reglas: ', array_to_string(triage.reasons, ', '), '; paciente: ', coalesce(name, '?')) AS detail,
    'Paciente en estado grave: ' || coalesce(
        nullif(
            array_to_string([coalesce(described[rule], translate(rule, '_[]', ' ')) FOR rule IN triage.reasons], '; '),
            ''
        ),
        'sin motivos registrados'
    ) || '.' AS body
FROM words
WHERE triage.level = 'grave' AND triage.triaged_at IS NOT NULL
UNION ALL
SELECT 2, 'pipeline_failed', 'high', 'pipeline_runs', run_id, started_at, NULL, NULL,
    'Run del pipeline fallido (' || trigger_type || ')',
    CASE WHEN error_message <> '' THEN error_message ELSE '(sin mensaje de error)' END,
    'La carga de datos ha fallado: '
        || CASE WHEN regexp_matches(error_message, '\S') THEN error_message ELSE '(sin mensaje de error)' END
FROM etl_runs
WHERE status = 'failed'
UNION ALL
SELECT 3, 'data_quality_low', 'medium', 'data_quality_summary', run_id || ':' || dimension, recorded_at, snapshot_id,
    dimension, 'Calidad de datos baja en ' || dimension,
    format('tasa {:.4f} sobre el umbral 0.10; {} rechazados de {}', rejection_rate, rejected, total),
    format(
        'En {} se rechazaron {} de {} registros ({:.1f}%), mas que el umbral del 10.0%.',
        dimension, rejected, total, rejection_rate * 100
    )
FROM quality_snapshots
WHERE rejection_rate > 0.10 AND rejection_rate::VARCHAR NOT LIKE '%nan'
