-- From clean: summary, the sales report for each value of scope.
${period_calendar},
summary AS (
    SELECT scope, year, month_name, day_of_week, is_holiday, holiday_name, sum(quantity)::BIGINT AS total_items_sold,
        sum(total_spent)::DOUBLE AS total_revenue, count(transaction_id) AS total_transactions
    FROM clean JOIN calendar ON date = transaction_date
    GROUP BY ALL
)
