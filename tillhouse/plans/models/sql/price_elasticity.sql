WITH ${cleaned_records},
weekly AS (
    SELECT item, date_trunc('week', transaction_date) AS week, ln(count(*)) AS y, ln(quantile_disc(price_per_unit, 0.5)::DOUBLE) AS x
    FROM priced
    WHERE NOT date_assumed AND price_per_unit > 0 AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-28'
    GROUP BY item, week
)
SELECT item, count(*) AS weeks, regr_slope(y, x) AS elasticity, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM weekly GROUP BY item
HAVING count(*) >= 20 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
