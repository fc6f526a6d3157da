WITH ${cleaned_records},
outcomes AS (
    SELECT date_trunc('month', ingest_datetime)::DATE AS ingest_month,
        unnest(['financial_integrity', 'id_present', 'positive_quantity', 'total_matches', 'date_in_calendar']) AS rule_name,
        unnest([kept, transaction_id NOT IN ('ERROR', 'UNKNOWN'), quantity > 0, abs(total_spent - quantity * price_per_unit) <= 0.01,
            transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31']) AS holds
    FROM repaired
)
SELECT ingest_month, rule_name, CASE WHEN rule_name = 'financial_integrity' THEN 'drop' ELSE 'warn' END AS on_failure,
    count(*) FILTER (holds) AS passed, count(*) FILTER (holds IS NOT true) AS failed
FROM outcomes GROUP BY ingest_month, rule_name
