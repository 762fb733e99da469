CASE greatest(p_normal, p_pneumonia, p_covid)
    WHEN p_normal THEN 'Normal'
    WHEN p_pneumonia THEN 'Pneumonia'
    ELSE 'COVID-19'
END
