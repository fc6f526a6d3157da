WITH ${file_records},
refreshes(scope, cutoff) AS (VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP '2026-01-01'), (3, TIMESTAMP 'infinity')),
records AS (
    SELECT file_records.*, arrived_at AS ingest_datetime, scope
    FROM file_records JOIN pos_files USING (file_name) JOIN refreshes ON arrived_at < cutoff
),
${cleaning},
${summary}
SELECT scope AS refresh_number, * EXCLUDE (scope) FROM summary
