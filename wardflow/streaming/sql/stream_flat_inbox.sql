WITH RECURSIVE
queue AS MATERIALIZED (
    SELECT drop_id, file_name, missing_columns = [] AS readable,
        row_number() OVER (ORDER BY arrived_at, drop_id, file_name) AS turn
    FROM ${delivered_files}
),
folder (turn, waiting, n_runs) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, 0::BIGINT
    UNION ALL
    SELECT queue.turn, CASE WHEN waiting <> file_name THEN NULL ELSE file_name END,
        n_runs + CASE WHEN waiting <> file_name THEN 1 ELSE 0 END
    FROM folder JOIN queue ON queue.turn = folder.turn + 1
),
pairs AS (SELECT unnest([turn - 1, turn]) AS turn, n_runs AS run_no FROM folder WHERE waiting IS NULL AND turn > 0),
files AS MATERIALIZED (
    SELECT *, bool_and(readable) OVER (PARTITION BY run_no) AND run_no IS NOT NULL AS loaded
    FROM inbox_files LEFT JOIN queue USING (drop_id, file_name) LEFT JOIN pairs USING (turn)
),
figures AS (
    WITH inbox_files AS (SELECT run_no AS drop_id, file_name, arrived_at, content FROM files WHERE loaded)
    SELECT drop_id AS run_no, dimension || '.csv' AS file_name, valid, rejected FROM ${inbox_quality_backfill}
)
SELECT drop_id, file_name,
    CASE
        WHEN turn IS NULL THEN 'ignored'
        WHEN loaded THEN 'loaded'
        WHEN run_no IS NOT NULL THEN 'failed'
        WHEN turn = max(turn) OVER () THEN 'waiting'
        ELSE 'replaced'
    END AS outcome,
    run_no, valid, rejected
FROM files LEFT JOIN figures USING (run_no, file_name)
