WITH requests AS (SELECT *, 'TRIAGE-' || strftime(received_at, '%Y%m%d') || '-' AS prefix FROM ${assessed_requests}),
taken AS (
    SELECT left(external_id, 16) AS prefix, max(right(external_id, 4))::INT AS last_number
    FROM patient_docs
    WHERE regexp_full_match(external_id, 'TRIAGE-[0-9]{8}-[0-9]{4}')
    GROUP BY 1
),
numbered AS (
    SELECT *, coalesce(last_number, 0) + count(level) OVER (PARTITION BY prefix ORDER BY received_at, request_id) AS n
    FROM requests LEFT JOIN taken USING (prefix)
)
SELECT request_id, CASE WHEN level IS NULL THEN 'invalid' WHEN n > 9999 THEN 'day full' ELSE 'created' END AS outcome,
    CASE outcome WHEN 'created' THEN prefix || lpad(n::VARCHAR, 4, '0') END AS external_id, age, level, score, reasons
FROM numbered
