SELECT source_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS shown_at,
    ['Triaje grave', 'Pipeline ETL fallido', 'Calidad de datos baja'][urgency] AS type_label,
    ['Critica', 'Alta', 'Media'][urgency] AS severity_label, dataset, body
FROM ${all_alerts}
