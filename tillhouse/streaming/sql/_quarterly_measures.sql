-- quarterly_measures: what the eight tables hold once the files of each quarter have arrived.
${file_records},
scopes AS (SELECT DISTINCT date_trunc('quarter', arrived_at)::DATE AS scope FROM pos_files),
records AS (
    SELECT file_records.*, arrived_at AS ingest_datetime, scope
    FROM file_records JOIN pos_files USING (file_name) JOIN scopes ON date_trunc('quarter', arrived_at) <= scope
),
${cleaning},
${table_measures},
quarterly_measures AS (
    FROM table_measures
    UNION ALL SELECT scope, 'raw_sales', count(file_name), NULL, NULL FROM scopes LEFT JOIN records USING (scope) GROUP BY scope
    UNION ALL SELECT scope, 'item_prices', count(item), NULL, NULL FROM scopes LEFT JOIN master_prices USING (scope) GROUP BY scope
    UNION ALL SELECT scope, 'dim_calendar', (SELECT count(*) FROM calendar), NULL, NULL FROM scopes
)
