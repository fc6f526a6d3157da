WITH ${cleaned_records}
SELECT strftime(transaction_date, '%Y%m%d')::INTEGER AS date_key, sum(quantity)::BIGINT AS total_items_sold,
    sum(total_spent)::DOUBLE AS total_revenue
FROM clean GROUP BY date_key
