SELECT path, label, class_index, count(*) OVER (PARTITION BY label) AS class_size
FROM dataset_files
JOIN (VALUES ('Normal', 'Normal', 0), ('Viral Pneumonia', 'Pneumonia', 1), ('COVID', 'COVID-19', 2))
    AS classes (folder, label, class_index) ON folder = split_part(path, '/', 1)
WHERE len(string_split(path, '/')) = 3 AND split_part(path, '/', 2) = 'images' AND ends_with(path, '.png')
