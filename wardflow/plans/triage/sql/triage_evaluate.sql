WITH forms AS (
    SELECT DISTINCT request_id, symptoms, vital_signs.*,
        coalesce(age, (strftime(received_at, '%Y%m%d')::INT - strftime(${real_birth_date}, '%Y%m%d')::INT) // 10000)
            AS age
    FROM triage_requests JOIN ${validate_triage} USING (request_id)
    WHERE is_valid
),
fired AS (
    SELECT request_id, age,
        concat_ws(
            ' ',
            CASE WHEN oxygen_saturation < 92 THEN 'spo2_lt_92' END,
            CASE WHEN systolic_bp < 90 THEN 'sbp_lt_90' END,
            CASE WHEN respiratory_rate > 30 THEN 'fr_gt_30' END,
            CASE WHEN heart_rate > 130 THEN 'fc_gt_130' END,
            CASE WHEN list_contains(symptoms, 'alteracion_conciencia') THEN 'alteracion_conciencia' END,
            CASE WHEN list_contains(symptoms, 'dolor_toracico_fuerte') THEN 'dolor_toracico_fuerte' END
        ) AS grave,
        concat_ws(
            ' ',
            CASE WHEN oxygen_saturation IN (92, 93, 94) THEN 'spo2_92_94' END,
            CASE WHEN temperature_celsius >= 39 THEN 'temp_ge_39' END,
            CASE WHEN respiratory_rate BETWEEN 22 AND 30 THEN 'fr_22_30' END,
            CASE WHEN heart_rate BETWEEN 110 AND 130 THEN 'fc_110_130' END,
            CASE
                WHEN age >= 70 AND (temperature_celsius >= 38 OR list_has_any(symptoms, ['tos', 'disnea', 'fiebre']))
                THEN 'anciano_riesgo_respiratorio'
            END
        ) AS medio,
        regexp_extract_all(CASE WHEN grave <> '' THEN grave ELSE medio END, '\w+') AS reasons
    FROM forms
)
SELECT request_id, age, CASE WHEN grave <> '' THEN 'grave' WHEN medio <> '' THEN 'medio' ELSE 'leve' END AS level,
    len(reasons)::INT AS score, reasons
FROM fired
