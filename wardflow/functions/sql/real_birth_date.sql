CASE
    WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birth_date >= '0001'
    THEN try_cast(birth_date AS DATE)
END
