WITH ${sale_days}
SELECT date, records, date_key FROM described_days
