p_normal BETWEEN 0 AND 1 AND p_pneumonia BETWEEN 0 AND 1 AND p_covid BETWEEN 0 AND 1
