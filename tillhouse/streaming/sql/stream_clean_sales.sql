-- Later records take no part in the master prices.
WITH records AS (SELECT *, 0 AS scope FROM pos_records),
${standardizing},
master_prices AS (
    SELECT scope, item, quantile_disc(price_per_unit, 0.5) AS master_price
    FROM priced WHERE ingest_datetime < TIMESTAMP '2025-01-01' GROUP BY scope, item
),
${repairing}
SELECT transaction_id, item, quantity, price_per_unit::DOUBLE AS price_per_unit, total_spent::DOUBLE AS total_spent,
    payment_method, location, transaction_date, ingest_datetime AS bronze_ingest_datetime
FROM clean
