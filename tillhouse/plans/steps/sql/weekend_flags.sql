WITH ${sale_days}
SELECT date, records, is_weekday, is_weekend FROM described_days
