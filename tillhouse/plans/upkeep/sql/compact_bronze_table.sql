WITH ${file_records}
SELECT file_records.*, arrived_at AS ingest_datetime FROM file_records JOIN pos_files USING (file_name)
