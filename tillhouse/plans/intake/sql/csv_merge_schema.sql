WITH ${file_lines}
SELECT folded AS column_name, count(DISTINCT file_name) AS files, count(value) AS non_null_values,
    (SELECT count(*) FROM data_lines) - count(value) AS null_values, count(DISTINCT value) AS distinct_values
FROM first_columns LEFT JOIN cells USING (file_name, folded)
WHERE folded <> ''
GROUP BY folded
