WITH ${cleaned_records}
SELECT ingest_datetime AS bronze_ingest_datetime, TIMESTAMP '2025-06-15 12:00:00' AS silver_processed_timestamp, count(*) AS sales
FROM clean GROUP BY ingest_datetime
