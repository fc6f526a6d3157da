WITH ${cleaned_records},
dated AS (SELECT item, date_trunc('month', transaction_date)::DATE AS month, price_per_unit FROM priced WHERE NOT date_assumed)
SELECT item, sale_month, count(*) AS priced_records, quantile_disc(price_per_unit, 0.5)::DOUBLE AS master_price
FROM (SELECT DISTINCT item, month AS sale_month FROM dated) JOIN dated USING (item)
WHERE date_diff('month', month, sale_month) BETWEEN 0 AND 2
GROUP BY item, sale_month
