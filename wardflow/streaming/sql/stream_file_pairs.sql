SELECT drop_id,
    CASE
        WHEN count(DISTINCT file_name) = 2 THEN 'ready'
        WHEN min(file_name) = 'patients.csv' THEN 'waiting for admissions'
        ELSE 'waiting for patients'
    END AS state,
    min(arrived_at) AS first_arrived_at, CASE state WHEN 'ready' THEN max(arrived_at) END AS ready_at,
    (epoch_us(ready_at) - epoch_us(first_arrived_at)) // 1000000 AS wait_seconds
FROM inbox_files
WHERE file_name IN ('patients.csv', 'admissions.csv')
GROUP BY 1
