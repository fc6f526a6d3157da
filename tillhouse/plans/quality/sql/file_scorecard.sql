WITH ${cleaned_records},
files AS (
    SELECT file_name, regexp_extract(file_name, '(?s)^.*/') AS folder, count(*) AS records, count(*) FILTER (damaged) AS damaged
    FROM standardized GROUP BY file_name
)
SELECT *, damaged / records AS damage_rate, sum(damaged) OVER folders / sum(records) OVER folders AS folder_rate,
    records >= 5 AND damaged * sum(records) OVER folders > 2 * records * sum(damaged) OVER folders AS flagged
FROM files WINDOW folders AS (PARTITION BY folder)
