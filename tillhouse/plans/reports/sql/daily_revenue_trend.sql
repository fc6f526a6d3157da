WITH ${cleaned_records},
daily AS (SELECT location, transaction_date AS date, count(*) AS sales, sum(total_spent) AS earned FROM period_sales GROUP BY ALL),
spine AS (SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily GROUP BY location)
SELECT location, date, coalesce(sales, 0) AS sale_count, coalesce(earned, 0)::DOUBLE AS revenue,
    coalesce(sum(earned) OVER (PARTITION BY location ORDER BY date ROWS 6 PRECEDING), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(earned) OVER (PARTITION BY location, year(date) ORDER BY date), 0)::DOUBLE AS revenue_ytd
FROM spine LEFT JOIN daily USING (location, date)
