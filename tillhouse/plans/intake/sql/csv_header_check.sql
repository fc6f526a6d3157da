WITH ${file_lines},
compared AS (
    SELECT file_name,
        ['Transaction ID', 'Item', 'Quantity', 'Price Per Unit', 'Total Spent', 'Payment Method', 'Location', 'Transaction Date'] AS expected,
        coalesce(names, []) AS found
    FROM pos_files
    LEFT JOIN (SELECT file_name, list(folded ORDER BY column_position) AS names FROM header_columns GROUP BY ALL) USING (file_name)
),
counted AS (
    SELECT *, list_filter(expected, lambda name: NOT list_contains(found, lower(name))) AS absent,
        len(found) - 8 + len(absent) AS extra
    FROM compared
)
SELECT file_name,
    CASE WHEN len(found) = 0 THEN 'empty' WHEN len(absent) > 0 THEN 'missing' WHEN extra > 0 THEN 'extra'
        WHEN found <> list_transform(expected, lambda name: lower(name)) THEN 'reordered' ELSE 'ok' END AS status,
    len(absent)::INTEGER AS missing_columns, extra::INTEGER AS extra_columns, absent[1] AS first_missing
FROM counted
