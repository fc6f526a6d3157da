WITH ${file_records}
SELECT file_name, count(*) AS records, count(corrupt_record) AS corrupt_records FROM file_records GROUP BY file_name
