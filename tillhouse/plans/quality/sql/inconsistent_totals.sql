WITH ${cleaned_records}
SELECT transaction_id, item, location, transaction_date, quantity, price_per_unit::DOUBLE AS price_per_unit,
    total_spent::DOUBLE AS total_spent, expected::DOUBLE AS expected_total, gap::DOUBLE AS difference, file_name
FROM (SELECT *, round(quantity * price_per_unit, 2) AS expected, total_spent - expected AS gap FROM standardized)
WHERE abs(gap) > 0.01
