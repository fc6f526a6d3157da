SELECT location, ingest_datetime AS silent_since, lead(ingest_datetime) OVER (PARTITION BY location ORDER BY ingest_datetime) AS resumed_at
FROM (SELECT DISTINCT location, ingest_datetime FROM pos_records WHERE location NOT IN ('ERROR', 'UNKNOWN', 'Unknown'))
QUALIFY coalesce(resumed_at, (SELECT max(ingest_datetime) FROM pos_records)) > silent_since + INTERVAL 72 HOUR
