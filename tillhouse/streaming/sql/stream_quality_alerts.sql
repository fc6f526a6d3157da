WITH ${cleaned_records},
windows AS (
    SELECT folder, window_start, count(*) AS records, count(*) FILTER (damaged) AS damaged
    FROM (SELECT regexp_extract(file_name, '(?s)^.*/') AS folder, ingest_datetime::DATE - unnest([0, 1, 2]) AS window_start, damaged FROM standardized)
    GROUP BY folder, window_start
)
SELECT *, damaged / records AS damage_rate FROM windows WHERE records >= 5 AND damaged * 10 > records * 3
