WITH ${cleaned_records}
SELECT location, count(*) AS records, count(*) FILTER (delay < 0) AS future_dated, count(*) FILTER (delay > 7) AS late,
    list_sort(list(delay) FILTER (delay >= 0))[(count(*) FILTER (delay >= 0) + 1) // 2] AS median_delay,
    list_sort(list(delay) FILTER (delay >= 0))[(95 * count(*) FILTER (delay >= 0) + 99) // 100] AS p95_delay,
    max(delay) FILTER (delay >= 0) AS max_delay
FROM (SELECT location, (ingest_datetime::DATE - transaction_date)::INTEGER AS delay FROM standardized WHERE NOT date_assumed)
GROUP BY location
