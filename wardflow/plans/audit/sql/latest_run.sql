SELECT run_id, trigger_type, status, started_at, finished_at, records_processed, records_rejected, images_processed,
    error_message
FROM etl_runs
ORDER BY started_at DESC, run_id
LIMIT 1
