WITH ${cleaned_records}
SELECT transaction_id, raw.*, file_name, ingest_datetime,
    CASE WHEN repaired.quantity IS NULL AND repaired.total_spent IS NULL THEN 'no_quantity_no_total'
        WHEN repaired.total_spent IS NULL THEN 'no_total' ELSE 'no_quantity' END AS reason,
    master_price::DOUBLE AS master_price
FROM repaired WHERE NOT kept
