WITH ${cleaned_records},
distances AS (SELECT *, abs(price_per_unit - master_price) AS distance FROM priced JOIN master_prices USING (scope, item)),
spreads AS (SELECT item, quantile_disc(distance, 0.5) AS spread FROM distances GROUP BY item)
SELECT transaction_id, item, location, price_per_unit::DOUBLE AS price_per_unit, master_price::DOUBLE AS master_price,
    spread::DOUBLE AS median_deviation, file_name
FROM distances JOIN spreads USING (item)
WHERE distance > 5 * spread AND 2 * distance > abs(distances.master_price)
