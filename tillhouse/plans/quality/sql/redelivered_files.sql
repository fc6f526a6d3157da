WITH ${cleaned_records},
files AS (
    SELECT file_name, min(ingest_datetime) AS time, count(*) AS records, coalesce(sum(read_total), 0)::DOUBLE AS repeated_revenue,
        list_sort(list([transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date])) AS sales
    FROM parsed GROUP BY file_name
)
SELECT file_name, first_value(file_name) OVER (PARTITION BY sales ORDER BY time, file_name) AS original_file, records, repeated_revenue
FROM files QUALIFY original_file <> file_name
