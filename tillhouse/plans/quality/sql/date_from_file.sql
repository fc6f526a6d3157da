WITH ${cleaned_records},
usual AS (
    SELECT file_name, transaction_date AS file_date, count(*) AS sales FROM standardized WHERE NOT date_assumed
    GROUP BY file_name, transaction_date
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, transaction_date DESC) = 1
)
SELECT transaction_id, file_name, coalesce(file_date, ingest_datetime::DATE) AS recovered_date,
    CASE WHEN file_date IS NULL THEN 'ingest' ELSE 'file' END AS date_source, coalesce(sales, 0) AS support,
    (ingest_datetime::DATE - recovered_date)::INTEGER AS days_moved
FROM standardized LEFT JOIN usual USING (file_name) WHERE date_assumed
