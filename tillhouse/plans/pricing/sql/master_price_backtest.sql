WITH ${cleaned_records}
SELECT item, quarter_start, master_price::DOUBLE AS master_price, count(*) AS records, count(*) FILTER (error = 0) AS exact_hits,
    sum(error)::DOUBLE / count(*) AS mean_error, sum(abs(error))::DOUBLE / count(*) AS mean_absolute_error,
    max(abs(error))::DOUBLE AS max_absolute_error
FROM (
    SELECT item, date_trunc('quarter', transaction_date)::DATE AS quarter_start, master_price, master_price - price_per_unit AS error
    FROM priced JOIN master_prices USING (item) WHERE NOT date_assumed
)
GROUP BY ALL
