WITH ${sale_days}
SELECT date, records, is_holiday, holiday_name FROM described_days
