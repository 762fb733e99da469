SELECT date_trunc('hour', received_at) AS hour_start, count(*) FILTER (level = 'grave') AS grave,
    count(*) FILTER (level = 'medio') AS medio, count(*) FILTER (level = 'leve') AS leve,
    count(*) FILTER (level IS NULL) AS invalid, count(*) AS total
FROM ${assessed_requests}
GROUP BY 1
