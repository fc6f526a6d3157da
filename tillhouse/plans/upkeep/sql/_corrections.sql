valid_corrections AS (
    SELECT DISTINCT * FROM pos_corrections
    WHERE transaction_id NOT IN ('ERROR', 'UNKNOWN') AND change_kind IN ('upsert', 'void') AND changed_at IS NOT NULL
),
winners AS (
    SELECT * FROM valid_corrections
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, correction_id DESC) = 1
)
