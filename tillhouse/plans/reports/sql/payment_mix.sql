WITH ${cleaned_records}
SELECT location, date_trunc('month', transaction_date)::DATE AS sale_month,
    coalesce(sum(total_spent) FILTER (payment_method = 'Card'), 0)::DOUBLE AS card_revenue,
    coalesce(sum(total_spent) FILTER (payment_method = 'Cash'), 0)::DOUBLE AS cash_revenue,
    coalesce(sum(total_spent) FILTER (payment_method = 'Wallet'), 0)::DOUBLE AS wallet_revenue,
    coalesce(sum(total_spent) FILTER (payment_method = 'Unknown'), 0)::DOUBLE AS unknown_revenue,
    coalesce(sum(total_spent) FILTER (payment_method NOT IN ('Card', 'Cash', 'Wallet', 'Unknown')), 0)::DOUBLE AS other_revenue,
    count(*) FILTER (payment_method = 'Cash') / nullif(count(*) FILTER (payment_method <> 'Unknown'), 0) AS cash_share
FROM period_sales GROUP BY location, sale_month
