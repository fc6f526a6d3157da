WITH ${cleaned_snapshots},
snapshots AS (
    SELECT transaction_id, item, quantity, price_per_unit::DOUBLE AS price_per_unit, total_spent::DOUBLE AS total_spent,
        payment_method, location, transaction_date, ingest_datetime
    FROM clean
),
${surplus}
FROM surplus
