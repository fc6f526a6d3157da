WITH ${column_values}
SELECT column_name, raw_value, occurrences, (sum(occurrences) OVER (PARTITION BY column_name))::BIGINT AS junk_values
FROM value_counts WHERE junk
QUALIFY occurrences * 100 >= junk_values
