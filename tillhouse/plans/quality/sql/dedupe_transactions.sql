WITH counted AS (
    SELECT * EXCLUDE (file_name), count(*) OVER sale AS copies,
        count(DISTINCT [item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date]) OVER sale AS variants
    FROM pos_records WHERE transaction_id NOT IN ('ERROR', 'UNKNOWN')
    WINDOW sale AS (PARTITION BY transaction_id)
)
FROM counted
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_datetime DESC, item NULLS LAST, quantity NULLS LAST,
    price_per_unit NULLS LAST, total_spent NULLS LAST, payment_method NULLS LAST, location NULLS LAST, transaction_date NULLS LAST) = 1
UNION ALL
SELECT * EXCLUDE (file_name), 1, 1 FROM pos_records WHERE transaction_id IS NULL OR transaction_id IN ('ERROR', 'UNKNOWN')
