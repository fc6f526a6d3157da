-- From standardized and master_prices: repaired, clean and period_sales.
filled AS (
    -- Divisions are done on whole ten-thousandths, because DuckDB divides decimals as doubles.
    SELECT *,
        coalesce(price_per_unit, master_price) AS price,
        coalesce(total_spent, TRY_CAST(round(quantity * price, 2) AS DECIMAL(18, 4))) AS total,
        (total * 10000)::HUGEINT AS total_units,
        coalesce(quantity, CASE WHEN price > 0 THEN TRY_CAST(total_units // nullif((price * 10000)::HUGEINT, 0) AS INTEGER) END) AS units,
        sign(total_units) * sign(units) * ((2 * abs(total_units) + 100 * abs(units::HUGEINT)) // nullif(200 * abs(units::HUGEINT), 0)) AS cents,
        coalesce(price, TRY_CAST(cents::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 4))) AS last_price
    FROM standardized LEFT JOIN master_prices USING (scope, item)
),
repaired AS (
    SELECT scope, transaction_id, item, units AS quantity, last_price AS price_per_unit, total AS total_spent,
        payment_method, location, transaction_date, date_assumed, file_name, ingest_datetime, raw, master_price,
        filled.quantity IS NULL OR filled.price_per_unit IS NULL OR filled.total_spent IS NULL AS incomplete,
        filled.price_per_unit IS NULL AND price IS NOT NULL AS price_from_master,
        filled.total_spent IS NULL AND total IS NOT NULL AS total_computed,
        filled.quantity IS NULL AND units IS NOT NULL AS quantity_computed,
        price IS NULL AND last_price IS NOT NULL AS price_computed,
        units IS NOT NULL AND total IS NOT NULL AS kept
    FROM filled
),
clean AS (SELECT * FROM repaired WHERE kept),
period_sales AS (SELECT * FROM clean WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
