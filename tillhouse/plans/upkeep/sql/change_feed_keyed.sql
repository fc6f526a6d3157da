WITH snapshots AS (FROM pos_snapshots WHERE transaction_id NOT IN ('ERROR', 'UNKNOWN')),
${surplus},
repeated AS (
    SELECT snapshot_time, transaction_id FROM old GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT snapshot_time, transaction_id FROM new GROUP BY ALL HAVING count(*) > 1
)
SELECT * REPLACE (
    CASE WHEN count(*) OVER (PARTITION BY snapshot_time, transaction_id) = 1 THEN change_type
        WHEN change_type = 'delete' THEN 'update_preimage' ELSE 'update_postimage' END AS change_type)
FROM surplus ANTI JOIN repeated USING (snapshot_time, transaction_id)
