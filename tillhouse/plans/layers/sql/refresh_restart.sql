WITH ${cleaned_files},
${summary}
SELECT 'raw_sales' AS table_name, count(*) AS row_count, NULL::BIGINT AS items_sold FROM records
UNION ALL SELECT 'item_prices', count(*), NULL FROM master_prices
UNION ALL SELECT 'dim_calendar', count(*), NULL FROM calendar
UNION ALL SELECT unnest(['clean_sales', 'fact_sales']), count(*), coalesce(sum(quantity), 0)::BIGINT FROM clean
UNION ALL SELECT 'dim_item', count(*), NULL FROM (SELECT DISTINCT item, price_per_unit FROM clean)
UNION ALL SELECT 'dim_location', count(DISTINCT location), NULL FROM clean
UNION ALL SELECT 'sales_summary', count(*), coalesce(sum(total_items_sold), 0)::BIGINT FROM summary
