WITH ${column_values}
SELECT column_name,
    coalesce(sum(occurrences) FILTER (raw_value IS NULL), 0)::BIGINT AS null_values,
    coalesce(sum(occurrences) FILTER (raw_value IN ('ERROR', 'UNKNOWN')), 0)::BIGINT AS marker_values,
    coalesce(sum(occurrences) FILTER (junk), 0)::BIGINT AS unreadable_values,
    coalesce(sum(occurrences) FILTER (raw_value <> trim(raw_value, ' ')), 0)::BIGINT AS padded_values,
    count(raw_value) AS distinct_values,
    max(length(raw_value))::INTEGER AS max_length,
    first(raw_value ORDER BY occurrences DESC, raw_value) FILTER (raw_value IS NOT NULL) AS top_value,
    max(occurrences) FILTER (raw_value IS NOT NULL) AS top_count
FROM (
    SELECT unnest(['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method', 'location',
        'transaction_date']) AS column_name
) LEFT JOIN value_counts USING (column_name)
GROUP BY column_name
