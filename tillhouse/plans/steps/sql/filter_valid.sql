WITH ${cleaned_records}
SELECT transaction_id, item, price_per_unit::DOUBLE AS price_per_unit, file_name FROM priced
