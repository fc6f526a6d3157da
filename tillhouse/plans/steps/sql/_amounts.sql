${cleaned_records},
amounts AS (SELECT * REPLACE (price_per_unit::DOUBLE AS price_per_unit, total_spent::DOUBLE AS total_spent) FROM repaired)
