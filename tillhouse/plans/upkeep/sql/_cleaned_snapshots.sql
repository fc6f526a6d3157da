records AS (SELECT *, '' AS file_name, ingest_datetime AS scope FROM pos_snapshots),
${cleaning}
