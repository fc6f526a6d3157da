WITH ${sale_days}
SELECT date, records, month_year, quarter_year FROM described_days
