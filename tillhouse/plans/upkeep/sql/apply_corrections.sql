WITH ${corrections}
SELECT * EXCLUDE (file_name, ingest_datetime), NULL::BIGINT AS correction_id
FROM pos_records ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date, correction_id
FROM winners WHERE change_kind = 'upsert'
