WITH ${cleaned_records}
SELECT item, quantile_disc(price_per_unit, 0.5)::DOUBLE AS master_price, count(*) AS priced_records, max(ingest_datetime) AS last_ingest
FROM priced GROUP BY item
