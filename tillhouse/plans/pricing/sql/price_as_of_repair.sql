WITH ${cleaned_records},
evidence AS (
    SELECT item, location, transaction_date AS price_date, quantile_disc(price_per_unit, 0.5) AS store_price
    FROM priced WHERE NOT date_assumed AND location <> 'Unknown' GROUP BY ALL
),
gaps AS (SELECT * FROM standardized LEFT JOIN master_prices USING (scope, item) WHERE named AND price_per_unit IS NULL)
SELECT transaction_id, gaps.item, gaps.location, transaction_date, coalesce(store_price, master_price)::DOUBLE AS filled_price, price_date,
    CASE WHEN store_price IS NOT NULL THEN 'store' WHEN master_price IS NOT NULL THEN 'master' ELSE 'none' END AS price_source
FROM gaps ASOF LEFT JOIN evidence ON gaps.item = evidence.item AND gaps.location = evidence.location AND transaction_date >= price_date
