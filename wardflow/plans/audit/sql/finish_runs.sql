WITH calls AS (
    SELECT run_id, count(*) AS n_calls, list(given ORDER BY finished_at DESC, call_id DESC) AS newest
    FROM (SELECT DISTINCT * FROM run_finishes) AS given
    GROUP BY 1
)
SELECT run_id, trigger_type, started_at,
    coalesce(newest[1].finished_at, finished_at) AS finished_at,
    coalesce(newest[1].status, status) AS status,
    coalesce(list_any_value([given.records_processed FOR given IN newest]), records_processed) AS records_processed,
    coalesce(list_any_value([given.records_rejected FOR given IN newest]), records_rejected) AS records_rejected,
    coalesce(list_any_value([given.images_processed FOR given IN newest]), images_processed) AS images_processed,
    coalesce(list_any_value([given.error_message FOR given IN newest]), error_message) AS error_message,
    coalesce(n_calls, 0) AS n_calls
FROM etl_runs LEFT JOIN calls USING (run_id)
