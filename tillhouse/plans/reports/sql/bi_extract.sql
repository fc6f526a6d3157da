WITH ${cleaned_records},
${period_calendar}
SELECT transaction_id, item, location, date, year, month, day_of_week, is_holiday, quantity, total_spent::DOUBLE AS total_spent
FROM clean JOIN calendar ON date = transaction_date
