WITH ${cleaned_records},
items AS (
    SELECT location, 'Q' || quarter(transaction_date) || ' ' || year(transaction_date) AS quarter_year, item,
        sum(quantity)::BIGINT AS items_sold, sum(total_spent) AS earned
    FROM period_sales GROUP BY ALL
),
shares AS (SELECT *, earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY location, quarter_year), 0)::DOUBLE AS revenue_share FROM items)
SELECT location, quarter_year, (row_number() OVER (PARTITION BY location, quarter_year ORDER BY earned DESC, item))::INTEGER AS item_rank,
    item, items_sold, earned::DOUBLE AS revenue, revenue_share
FROM shares WHERE item <> 'Other' QUALIFY item_rank <= 5
