-- From pos_files: headers, header_columns, data_lines and cells. Commas between quotes separate nothing.
all_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT file_name, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\n|\r') AS lines FROM pos_files)
),
split_lines AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_number) = 1 AS is_header,
        string_split(array_to_string(list_transform(string_split(line, '"'),
            lambda part, i: CASE WHEN i % 2 = 1 THEN replace(part, ',', chr(31)) ELSE part END), ''), chr(31)) AS fields
    FROM all_lines WHERE trim(line, ' ') <> ''
),
headers AS (SELECT file_name, fields AS header FROM split_lines WHERE is_header),
header_columns AS (
    SELECT *, translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_position FROM headers)
),
first_columns AS (SELECT file_name, folded, min(column_position) AS column_position FROM header_columns GROUP BY ALL),
data_lines AS (
    SELECT file_name, line_number, line, fields, len(header) AS expected_fields, len(fields) AS found_fields
    FROM split_lines JOIN headers USING (file_name) WHERE NOT is_header
),
cells AS (
    SELECT file_name, line_number, folded, nullif(fields[column_position], '') AS value
    FROM data_lines JOIN first_columns USING (file_name)
)
