SELECT drop_id, max(arrived_at) AS ready_at, bool_and(missing_columns = []) AS loadable
FROM ${delivered_files}
GROUP BY 1
HAVING count(DISTINCT file_name) = 2
