CASE
    WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND admission_date >= '0001'
    THEN try_cast(admission_date AS DATE)
END
