WITH split AS (
    SELECT drop_id, file_name, arrived_at,
        CASE file_name
            WHEN 'patients.csv' THEN ['external_id', 'name', 'birth_date', 'gender', 'blood_type']
            WHEN 'admissions.csv' THEN [
                'patient_external_id', 'admission_date', 'discharge_date', 'department', 'diagnosis_code',
                'diagnosis_description', 'status'
            ]
        END AS required,
        [
            [
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF replace(line, ' ', '') <> ''
        ] AS lines
    FROM inbox_files
    WHERE file_name IN ('patients.csv', 'admissions.csv')
),
headed AS (SELECT *, coalesce(lines[1], []) AS header FROM split)
SELECT drop_id, file_name, arrived_at, header, lines[2:] AS records,
    [name FOR name IN required IF len([given FOR given IN header IF given = name]) <> 1] AS missing_columns,
    [name FOR name IN header IF name <> '' AND NOT list_contains(required, name)] AS extra_columns
FROM headed
