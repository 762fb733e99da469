CASE WHEN p_covid >= 0.35 THEN 'COVID-19' WHEN p_normal >= p_pneumonia THEN 'Normal' ELSE 'Pneumonia' END
