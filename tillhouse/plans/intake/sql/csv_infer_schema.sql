WITH ${file_lines},
column_values AS (
    SELECT file_name, column_position, column_name, nullif(fields[column_position], '') AS value
    FROM header_columns LEFT JOIN data_lines USING (file_name)
)
SELECT file_name, column_position::INTEGER AS column_position, column_name,
    CASE WHEN count(value) = 0 THEN 'string'
        WHEN count(value) = count(TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS INTEGER)) THEN 'int'
        WHEN count(value) = count(TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity')) THEN 'double'
        WHEN count(value) = count(TRY_CAST(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(value) AS non_null_values
FROM column_values
GROUP BY file_name, column_position, column_name
