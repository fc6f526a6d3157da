WITH ${cleaned_records}
SELECT ingest_datetime::DATE AS ingest_date, count(*) AS raw_records, count(*) FILTER (NOT kept) AS dropped,
    count(*) FILTER (kept AND NOT inside) AS outside_calendar, count(*) FILTER (kept AND inside) AS reported,
    count(*) FILTER (kept AND inside AND transaction_id IS NULL) AS reported_without_id,
    coalesce(sum(total_spent) FILTER (kept AND NOT inside), 0)::DOUBLE AS outside_revenue,
    coalesce(sum(total_spent) FILTER (kept AND inside), 0)::DOUBLE AS reported_revenue
FROM (SELECT *, transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' AS inside FROM repaired)
GROUP BY ingest_date
