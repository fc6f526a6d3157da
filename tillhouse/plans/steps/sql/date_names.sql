WITH ${sale_days}
SELECT date, records, day_of_week, day_of_week_abbr, month_name FROM described_days
