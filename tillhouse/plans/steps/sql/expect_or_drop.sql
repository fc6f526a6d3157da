WITH ${amounts}
SELECT transaction_id, item, quantity, price_per_unit, total_spent, quantity_computed OR total_computed AS saved_by_repair
FROM amounts WHERE kept
