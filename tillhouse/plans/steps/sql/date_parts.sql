WITH ${sale_days}
SELECT date, records, year, month, day_of_month, quarter, week_of_year, day_of_year,
    (dayofweek(date) + 1)::INT AS day_of_week_num
FROM described_days
