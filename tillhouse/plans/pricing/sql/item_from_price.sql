WITH ${cleaned_records},
choices AS (
    SELECT location, price_per_unit, date_trunc('month', transaction_date) AS month, count(DISTINCT item) AS items, min(item) AS name
    FROM priced GROUP BY ALL
),
nameless AS (SELECT *, date_trunc('month', transaction_date) AS month FROM standardized WHERE NOT named AND price_per_unit IS NOT NULL)
SELECT transaction_id, location, transaction_date, price_per_unit::DOUBLE AS price_per_unit, coalesce(items, 0) AS candidates,
    CASE WHEN items = 1 THEN name END AS recovered_item
FROM nameless LEFT JOIN choices USING (location, price_per_unit, month)
