SELECT received_at::DATE AS day,
    CASE
        WHEN hour(received_at) < 7 OR hour(received_at) >= 23 THEN 'turno noche'
        WHEN hour(received_at) < 15 THEN 'turno manana'
        ELSE 'turno tarde'
    END AS shift,
    count(*) FILTER (level = 'grave') AS grave, count(*) FILTER (level = 'medio') AS medio,
    count(*) FILTER (level = 'leve') AS leve, count(*) AS total
FROM ${assessed_requests}
WHERE level IS NOT NULL
GROUP BY 1, 2
