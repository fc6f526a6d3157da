WITH ${corrections}
SELECT transaction_id,
    CASE WHEN change_kind = 'upsert' THEN COLUMNS('^(item|quantity|price_per_unit|total_spent|payment_method|location|transaction_date)$') END AS '\1',
    correction_id, changed_at, change_kind = 'void' AS is_void
FROM winners
