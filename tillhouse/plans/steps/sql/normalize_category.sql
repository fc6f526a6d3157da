WITH ${cleaned_records}
SELECT 'location' AS column_name, raw.location AS raw_value, location AS value, count(*) AS occurrences FROM standardized GROUP BY ALL
UNION ALL
SELECT 'payment_method', raw.payment_method, payment_method, count(*) FROM standardized GROUP BY ALL
