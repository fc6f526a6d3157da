WITH ${file_records}
SELECT corrupt_record, * EXCLUDE (corrupt_record, file_name) FROM file_records WHERE corrupt_record IS NOT NULL
