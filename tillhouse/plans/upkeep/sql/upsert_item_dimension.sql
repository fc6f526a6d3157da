WITH ${cleaned_records}
SELECT sha256(item) AS item_key, item, min(ingest_datetime) AS first_seen, max(ingest_datetime) AS last_seen, count(*) AS records,
    (first(price_per_unit ORDER BY ingest_datetime DESC, price_per_unit) FILTER (price_per_unit IS NOT NULL))::DOUBLE AS current_price
FROM standardized GROUP BY item
