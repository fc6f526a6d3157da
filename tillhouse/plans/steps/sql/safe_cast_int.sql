WITH ${cleaned_records}
SELECT 'quantity' AS column_name, quantity AS raw_value, read_quantity AS value, count(*) AS occurrences FROM parsed GROUP BY ALL
