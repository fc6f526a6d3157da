WITH ${cleaned_records},
dimension AS (SELECT item, count(*) AS dimension_rows FROM (SELECT DISTINCT item, price_per_unit FROM clean) GROUP BY item)
SELECT sha256(item) AS item_key, item, dimension_rows, count(*) AS fact_rows, sum(total_spent)::DOUBLE AS true_revenue,
    sum(dimension_rows)::BIGINT AS joined_rows, sum(total_spent * dimension_rows)::DOUBLE AS joined_revenue,
    dimension_rows = 1 AS key_is_unique
FROM clean JOIN dimension USING (item)
GROUP BY item, dimension_rows
