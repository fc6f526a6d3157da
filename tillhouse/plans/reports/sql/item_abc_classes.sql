WITH ${cleaned_records},
items AS (
    SELECT year(transaction_date)::INTEGER AS year, item, sum(total_spent) AS earned
    FROM period_sales WHERE item <> 'Other' GROUP BY ALL HAVING earned > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS item_rank, sum(earned) OVER best_first AS so_far, sum(earned) OVER (PARTITION BY year) AS total
    FROM items WINDOW best_first AS (PARTITION BY year ORDER BY earned DESC, item)
)
SELECT year, item, earned::DOUBLE AS revenue, item_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A' WHEN (so_far - earned) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
