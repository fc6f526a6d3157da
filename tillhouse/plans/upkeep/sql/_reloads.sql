reloads AS (
    SELECT ingest_datetime AS snapshot_time, lag(ingest_datetime) OVER (ORDER BY ingest_datetime) AS earlier_time
    FROM (SELECT DISTINCT ingest_datetime FROM pos_snapshots)
    QUALIFY earlier_time IS NOT NULL
)
