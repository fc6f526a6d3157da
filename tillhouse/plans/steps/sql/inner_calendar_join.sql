WITH ${cleaned_records},
${period_calendar}
SELECT date_key, transaction_id, quantity, total_spent::DOUBLE AS total_spent, year, month_name, day_of_week, is_holiday, holiday_name
FROM clean JOIN calendar ON date = transaction_date
