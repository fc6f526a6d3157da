under_headers AS (
    SELECT transaction_id AS "Transaction ID", item AS "Item", quantity AS "Quantity", price_per_unit AS "Price Per Unit",
        total_spent AS "Total Spent", payment_method AS "Payment Method", location AS "Location",
        transaction_date AS "Transaction Date", file_name, ingest_datetime
    FROM pos_records
)
