SELECT *
FROM (SELECT DISTINCT request_id, received_at FROM triage_requests) LEFT JOIN ${triage_evaluate} USING (request_id)
