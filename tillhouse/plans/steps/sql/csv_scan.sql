WITH ${file_records}
SELECT * EXCLUDE (corrupt_record, file_name) FROM file_records
