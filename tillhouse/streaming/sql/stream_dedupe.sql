SELECT * FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM pos_records WHERE transaction_id NOT IN ('ERROR', 'UNKNOWN'))
QUALIFY coalesce(ingest_datetime - INTERVAL 14 DAY > lag(ingest_datetime) OVER (
    PARTITION BY transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date
    ORDER BY ingest_datetime), true)
UNION ALL
SELECT * EXCLUDE (file_name) FROM pos_records WHERE transaction_id IS NULL OR transaction_id IN ('ERROR', 'UNKNOWN')
