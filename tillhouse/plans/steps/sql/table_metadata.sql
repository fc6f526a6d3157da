WITH ${cleaned_records}
SELECT 'raw_sales' AS table_name, true AS has_comment, 'bronze' AS quality, 'bronze' AS layer, 'csv' AS source_format, count(*) AS row_count
FROM records
UNION ALL SELECT 'clean_sales', true, 'silver', 'silver', '', count(*) FROM clean
UNION ALL SELECT 'dim_location', true, 'gold', 'gold', '', count(DISTINCT location) FROM clean
