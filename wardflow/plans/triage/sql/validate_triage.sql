WITH forms AS (SELECT DISTINCT *, vital_signs.* FROM triage_requests),
checked AS (
    SELECT request_id, birth_date IS NULL AND age IS NULL AS ageless,
        [
            CASE WHEN regexp_full_match(coalesce(name, ''), '[\p{Z}\x09-\x0D\x{85}]*') THEN 'name' END,
            CASE WHEN coalesce(gender, '') NOT IN ('M', 'F', 'Other') THEN 'gender' END,
            CASE
                WHEN birth_date IS NOT NULL AND (${real_birth_date} <= received_at::DATE) IS NOT TRUE THEN 'birth_date'
            END,
            CASE WHEN age < 0 OR age > 130 THEN 'age' END
        ] || CASE WHEN vital_signs IS NULL THEN ['vital_signs'] ELSE [
            CASE WHEN (temperature_celsius BETWEEN 30 AND 45) IS NOT TRUE THEN 'temperature_celsius' END,
            CASE WHEN (oxygen_saturation BETWEEN 0 AND 100) IS NOT TRUE THEN 'oxygen_saturation' END,
            CASE WHEN (heart_rate BETWEEN 0 AND 300) IS NOT TRUE THEN 'heart_rate' END,
            CASE WHEN (respiratory_rate BETWEEN 0 AND 100) IS NOT TRUE THEN 'respiratory_rate' END,
            CASE WHEN (systolic_bp BETWEEN 0 AND 300) IS NOT TRUE THEN 'systolic_bp' END
        ] END AS verdicts,
        [field FOR field IN verdicts IF field IS NOT NULL] AS failed
    FROM forms
)
SELECT request_id, failed = [] AND NOT ageless AS is_valid,
    CASE WHEN failed = [] AND ageless THEN ['birth_date_or_age'] ELSE failed END AS failed_fields
FROM checked
