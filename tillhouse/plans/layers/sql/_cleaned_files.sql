${file_records},
records AS (SELECT *, TIMESTAMP '2025-06-15 12:00:00' AS ingest_datetime, 0 AS scope FROM file_records),
${cleaning}
