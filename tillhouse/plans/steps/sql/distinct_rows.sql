WITH ${cleaned_records}
SELECT DISTINCT location, payment_method FROM standardized
