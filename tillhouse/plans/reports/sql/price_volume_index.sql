WITH ${cleaned_records},
items AS (
    SELECT location, item, year(transaction_date) AS year, sum(quantity) AS units, sum(total_spent) AS earned
    FROM period_sales WHERE item <> 'Other' GROUP BY ALL HAVING units > 0 AND earned > 0
),
locations AS (
    SELECT location, count(*) AS comparable_items, sum(base.earned)::DOUBLE AS revenue_2024, sum(later.earned)::DOUBLE AS revenue_2025,
        sum(later.units * (base.earned::DOUBLE / base.units)) AS volume
    FROM items AS base JOIN items AS later USING (location, item)
    WHERE base.year = 2024 AND later.year = 2025 GROUP BY location
)
SELECT * EXCLUDE (volume), revenue_2025 / volume AS price_index, volume / revenue_2024 AS volume_index FROM locations
