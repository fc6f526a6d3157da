WITH ${cleaned_records},
monthly AS (
    SELECT item, location, date_trunc('month', transaction_date)::DATE AS month, quantile_disc(price_per_unit, 0.5) AS price, count(*) AS n
    FROM priced WHERE NOT date_assumed GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY item, location ORDER BY month)
        - row_number() OVER (PARTITION BY item, location, price ORDER BY month) AS island
    FROM monthly
)
SELECT item, location, min(month) AS valid_from, lead(min(month)) OVER (PARTITION BY item, location ORDER BY min(month)) AS valid_to,
    price::DOUBLE AS price, sum(n)::BIGINT AS records
FROM islands GROUP BY item, location, islands.price, island
