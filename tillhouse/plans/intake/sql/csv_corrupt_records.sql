WITH ${file_lines}
SELECT file_name, line_number, expected_fields::INTEGER AS expected_fields, found_fields::INTEGER AS found_fields,
    line AS corrupt_record
FROM data_lines WHERE expected_fields <> found_fields
