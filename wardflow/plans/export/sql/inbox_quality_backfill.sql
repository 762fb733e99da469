WITH counts AS (
    SELECT drop_id, dimension, loadable,
        CASE WHEN loadable THEN count(*) FILTER (is_valid) END AS valid,
        CASE WHEN loadable THEN count(*) FILTER (NOT is_valid) END AS rejected
    FROM (SELECT *, unnest(['patients', 'admissions']) AS dimension FROM ${complete_drops})
    LEFT JOIN ${delivered_records} USING (drop_id, dimension)
    GROUP BY 1, 2, 3
)
SELECT drop_id, dimension, CASE WHEN loadable THEN 'success' ELSE 'failed' END AS status,
    valid + rejected AS total, valid, rejected, rejected / greatest(total, 1) AS rejection_rate,
    rejected * 10 > total AS would_alert
FROM counts
