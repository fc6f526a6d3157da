WITH records AS (
    SELECT *, 'first' AS scope FROM pos_records WHERE ingest_datetime < TIMESTAMP '2025-07-01'
    UNION ALL
    SELECT *, 'backfill' FROM pos_records
),
${cleaning}
SELECT date_trunc('month', transaction_date)::DATE AS sale_month, scope = 'backfill' AS rebuilt, count(*) AS facts,
    sum(quantity)::BIGINT AS items_sold, sum(total_spent)::DOUBLE AS revenue
FROM clean
WHERE (scope = 'backfill') = (transaction_date BETWEEN DATE '2025-05-01' AND DATE '2025-07-31')
GROUP BY ALL
