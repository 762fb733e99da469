SELECT drop_id, file_name,
    CASE WHEN header IS NULL THEN 'ignored' WHEN missing_columns = [] THEN 'ok' ELSE 'missing columns' END AS status,
    missing_columns, extra_columns, len(records) AS data_rows
FROM inbox_files LEFT JOIN ${delivered_files} USING (drop_id, file_name)
