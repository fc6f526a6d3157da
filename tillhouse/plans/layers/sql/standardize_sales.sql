WITH ${cleaned_records}
SELECT transaction_id, item, quantity, price_per_unit::DOUBLE AS price_per_unit, total_spent::DOUBLE AS total_spent,
    payment_method, location, transaction_date, date_assumed, file_name, ingest_datetime
FROM standardized
