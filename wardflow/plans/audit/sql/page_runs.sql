SELECT row_number() OVER (ORDER BY started_at DESC, run_id) AS position, run_id, trigger_type,
    strftime(started_at, '%Y-%m-%d %H:%M:%S') AS started,
    coalesce(strftime(finished_at, '%Y-%m-%d %H:%M:%S'), '—') AS finished,
    CASE status
        WHEN 'success' THEN '[OK] success'
        WHEN 'failed' THEN '[FAIL] failed'
        WHEN 'running' THEN '[..] running'
        WHEN '' THEN '?'
        ELSE status
    END AS status_label,
    records_processed, records_rejected,
    CASE status WHEN 'failed' THEN coalesce(nullif(error_message, ''), '(sin mensaje de error)') END AS error,
    count(*) OVER () AS visible, (SELECT count(*) FROM etl_runs WHERE trigger_type = 'e2e-test') AS hidden,
    (visible + 19) // 20 AS last_page
FROM etl_runs
WHERE trigger_type <> 'e2e-test'
QUALIFY position <= 20
