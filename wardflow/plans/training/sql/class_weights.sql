WITH sizes AS (
    SELECT label, count(path) AS n_images, round_even(n_images * 8 / 10, 0)::BIGINT AS n_train,
        round_even(n_images / 10, 0)::BIGINT AS n_val, n_images - n_train - n_val AS n_test
    FROM (SELECT unnest(['Normal', 'Pneumonia', 'COVID-19']) AS label) LEFT JOIN ${dataset_discover} USING (label)
    GROUP BY 1
),
balanced AS (SELECT *, sum(n_train) OVER () / (3 * nullif(n_train, 0)) AS balanced_weight FROM sizes)
SELECT *, sqrt(balanced_weight) / avg(sqrt(balanced_weight)) OVER () AS softened_weight
FROM balanced
