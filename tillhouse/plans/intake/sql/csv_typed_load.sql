WITH ${file_lines},
judged AS (
    SELECT folded, value, value NOT IN ('ERROR', 'UNKNOWN') AS counts,
        TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS INTEGER) IS NOT NULL AS is_int,
        TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity') AS is_double,
        value >= '0001' AND TRY_CAST(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) IS NOT NULL AS is_date
    FROM cells WHERE value IS NOT NULL
),
tallies AS (
    SELECT folded, count(*) AS n, count_if(counts) AS m, count_if(is_int) AS ints, count_if(is_bigint) AS bigints,
        count_if(is_double) AS doubles, count_if(is_date) AS dates
    FROM judged GROUP BY folded
),
types AS (
    SELECT folded,
        CASE n WHEN ints THEN 'int' WHEN bigints THEN 'bigint' WHEN doubles THEN 'double' WHEN dates THEN 'date'
            ELSE 'string' END AS strict_type,
        CASE WHEN m = 0 THEN 'string' WHEN 10 * ints >= 9 * m THEN 'int' WHEN 10 * bigints >= 9 * m THEN 'bigint'
            WHEN 10 * doubles >= 9 * m THEN 'double' WHEN 10 * dates >= 9 * m THEN 'date' ELSE 'string' END AS stored_type
    FROM (SELECT DISTINCT folded FROM first_columns WHERE folded <> '') LEFT JOIN tallies USING (folded)
),
stored AS (
    SELECT *, CASE stored_type WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint WHEN 'double' THEN is_double
            WHEN 'date' THEN is_date ELSE true END AS fits,
        CASE WHEN fits AND stored_type IN ('int', 'bigint', 'double') THEN TRY_CAST(value AS DOUBLE) END AS number,
        CASE WHEN fits AND stored_type = 'date' THEN TRY_CAST(value AS DATE) END AS day
    FROM types LEFT JOIN judged USING (folded)
)
SELECT folded AS column_name, strict_type, stored_type, count(value) FILTER (fits) AS stored_values,
    (SELECT count(*) FROM data_lines) - stored_values AS null_values, count(value) FILTER (NOT fits) AS rejected_values,
    sum(number) FILTER (isfinite(number)) AS number_sum, min(day) AS first_date, max(day) AS last_date
FROM stored
GROUP BY folded, strict_type, stored_type
