WITH ${cleaned_records}
SELECT ['month', 'quarter', NULL, 'year', NULL, NULL, NULL, 'all'][grouping(year, quarter, month) + 1] AS time_level,
    year, quarter, month, location, sum(quantity)::BIGINT AS total_items_sold, sum(total_spent)::DOUBLE AS total_revenue,
    count(transaction_id) AS total_transactions, count(DISTINCT item) AS distinct_items
FROM (
    SELECT *, year(transaction_date)::INTEGER AS year, quarter(transaction_date)::INTEGER AS quarter, month(transaction_date)::INTEGER AS month
    FROM period_sales
)
GROUP BY ROLLUP (year, quarter, month), ROLLUP (location)
HAVING count(*) > 0
