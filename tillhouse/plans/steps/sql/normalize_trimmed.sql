WITH ${cleaned_records}
SELECT 'item' AS column_name, raw.item AS raw_value, item AS value, count(*) AS occurrences FROM standardized GROUP BY ALL
