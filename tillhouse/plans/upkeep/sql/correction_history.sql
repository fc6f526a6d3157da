WITH ${corrections},
counting AS (
    SELECT * FROM valid_corrections
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY transaction_id, changed_at)
),
periods AS (SELECT *, lead(changed_at) OVER (PARTITION BY transaction_id ORDER BY changed_at) AS valid_to FROM counting)
SELECT correction_id, transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods WHERE change_kind = 'upsert'
