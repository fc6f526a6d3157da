WITH ${corrections}
SELECT correction_id, correction.transaction_id, change_kind, received_at, count(ingest_datetime) AS matched_records,
    min(ingest_datetime) AS first_ingest
FROM valid_corrections AS correction LEFT JOIN pos_records AS record ON record.transaction_id = correction.transaction_id
    AND ingest_datetime BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 7 DAY
GROUP BY ALL
