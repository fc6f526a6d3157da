WITH ${cleaned_records},
${period_calendar},
special AS (
    SELECT date, min(feast_days.holiday_name) AS holiday_name
    FROM calendar JOIN feast_days ON month = month_number AND calendar.day_of_month = feast_days.day_of_month
    WHERE feast_days.holiday_name IS NOT NULL GROUP BY date
)
SELECT date, holiday_name, coalesce(sum(quantity), 0)::BIGINT AS total_items_sold, coalesce(sum(total_spent), 0)::DOUBLE AS total_revenue,
    count(transaction_id) AS total_transactions
FROM special LEFT JOIN clean ON transaction_date = date
GROUP BY date, holiday_name
