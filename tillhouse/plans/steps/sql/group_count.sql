WITH ${cleaned_records}
SELECT strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key, count(*) AS facts, count(transaction_id) AS total_transactions
FROM clean GROUP BY date_key
