${cleaned_records},
column_values AS (
    SELECT unnest(['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method', 'location',
            'transaction_date']) AS column_name,
        unnest([transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date]) AS raw_value,
        unnest([false, false, read_quantity IS NULL, read_price IS NULL, read_total IS NULL, false, false, read_date IS NULL]) AS unread
    FROM parsed
),
value_counts AS (
    SELECT column_name, raw_value, unread AND raw_value NOT IN ('ERROR', 'UNKNOWN') AS junk, count(*) AS occurrences
    FROM column_values GROUP BY ALL
)
