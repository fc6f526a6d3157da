WITH ${cleaned_records}
SELECT location, transaction_id, sha256('audit:' || transaction_id) AS draw_key,
    (row_number() OVER (PARTITION BY location ORDER BY sha256('audit:' || transaction_id)))::INTEGER AS draw_rank,
    count(*) OVER (PARTITION BY location) AS population, population / least(population, 20) AS weight
FROM (SELECT DISTINCT location, transaction_id FROM clean WHERE incomplete AND transaction_id NOT IN ('ERROR', 'UNKNOWN'))
QUALIFY draw_rank <= 20
