${file_lines},
file_records AS (
    SELECT max(value) FILTER (folded = 'transaction id') AS transaction_id, max(value) FILTER (folded = 'item') AS item,
        max(value) FILTER (folded = 'quantity') AS quantity, max(value) FILTER (folded = 'price per unit') AS price_per_unit,
        max(value) FILTER (folded = 'total spent') AS total_spent, max(value) FILTER (folded = 'payment method') AS payment_method,
        max(value) FILTER (folded = 'location') AS location, max(value) FILTER (folded = 'transaction date') AS transaction_date,
        max(line) FILTER (expected_fields <> found_fields) AS corrupt_record, file_name
    FROM data_lines JOIN cells USING (file_name, line_number)
    GROUP BY file_name, line_number
)
