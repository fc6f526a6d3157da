WITH ${amounts}
SELECT transaction_id, item, quantity, price_per_unit, total_spent FROM amounts WHERE price_from_master
