WITH ${cleaned_records}
SELECT 'total_spent' AS column_name, total_spent AS raw_value, read_total::DOUBLE AS value, count(*) AS occurrences FROM parsed GROUP BY ALL
UNION ALL
SELECT 'price_per_unit', price_per_unit, read_price::DOUBLE, count(*) FROM parsed GROUP BY ALL
