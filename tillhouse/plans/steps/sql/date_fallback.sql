WITH ${cleaned_records}
SELECT transaction_date, count(*) FILTER (NOT date_assumed) AS dated, count(*) FILTER (date_assumed) AS assumed
FROM standardized GROUP BY transaction_date
