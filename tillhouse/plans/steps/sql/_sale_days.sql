${cleaned_records},
sale_days AS (SELECT transaction_date AS date, count(*) AS records FROM standardized GROUP BY date),
days AS (SELECT date FROM sale_days),
${calendar},
described_days AS (FROM sale_days JOIN calendar USING (date))
