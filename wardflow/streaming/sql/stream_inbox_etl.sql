WITH loads AS (
    SELECT external_id, drop_id, ready_at, count(*) FILTER (dimension = 'admissions') AS n_admissions
    FROM ${delivered_records} JOIN ${complete_drops} USING (drop_id)
    WHERE loadable AND is_valid
    GROUP BY 1, 2, 3
)
SELECT external_id, count(*) AS n_loads, min(ready_at) AS created_at, max(ready_at) AS updated_at,
    last(drop_id ORDER BY ready_at, drop_id) AS last_drop_id,
    last(n_admissions ORDER BY ready_at, drop_id) AS n_admissions
FROM loads
GROUP BY 1
