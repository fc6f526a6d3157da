WITH ${cleaned_records}
SELECT item, master_price::DOUBLE AS master_price FROM master_prices
