(2026 - year(${real_birth_date}) - (month(${real_birth_date}) > 2)::INT)::INT
