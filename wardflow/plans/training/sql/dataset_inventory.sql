SELECT parts[1] AS folder, count(*) AS n_files,
    count(*) FILTER (len(parts) = 3 AND parts[2] = 'images' AND ends_with(parts[3], '.png')) AS n_pictures,
    bool_or(len(parts) > 2 AND parts[2] = 'images') AS has_images,
    CASE folder WHEN 'Normal' THEN 'Normal' WHEN 'Viral Pneumonia' THEN 'Pneumonia' WHEN 'COVID' THEN 'COVID-19' END
        AS label
FROM (SELECT string_split(path, '/') AS parts FROM dataset_files)
WHERE len(parts) > 1
GROUP BY 1
