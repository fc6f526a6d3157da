WITH ${file_lines},
files AS (
    SELECT file_name,
        1 + (arrived_at >= '2024-07-01')::INTEGER + (arrived_at >= '2025-01-01')::INTEGER + (arrived_at >= '2025-07-01')::INTEGER AS load_number,
        nullif(first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name), file_name) AS copy_of
    FROM pos_files
)
SELECT files.*, count(line) AS records, count(line) FILTER (expected_fields <> found_fields) AS corrupt_records
FROM files LEFT JOIN data_lines ON data_lines.file_name = files.file_name AND copy_of IS NULL
GROUP BY ALL
