WITH ${cleaned_records}
SELECT location, transaction_date, count(*) AS records, sum(total_spent)::DOUBLE AS revenue
FROM standardized
WHERE NOT date_assumed AND total_spent IS NOT NULL AND ingest_datetime::DATE - transaction_date BETWEEN 0 AND 7
GROUP BY location, transaction_date
