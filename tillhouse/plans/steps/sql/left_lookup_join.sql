WITH ${cleaned_records}
SELECT item, transaction_id, price_per_unit::DOUBLE AS price_per_unit, master_price::DOUBLE AS master_price
FROM standardized LEFT JOIN master_prices USING (item)
