WITH ${cleaned_records}
SELECT transaction_id, item, quantity, price_per_unit::DOUBLE AS price_per_unit, total_spent::DOUBLE AS total_spent,
    TRY_CAST(round(quantity * standardized.price_per_unit, 2) AS DECIMAL(18, 4))::DOUBLE AS implied_total
FROM standardized
