${versions},
surplus AS (
    SELECT snapshot_time, 'insert' AS change_type, * EXCLUDE (snapshot_time) FROM (FROM new EXCEPT ALL FROM old)
    UNION ALL
    SELECT snapshot_time, 'delete', * EXCLUDE (snapshot_time) FROM (FROM old EXCEPT ALL FROM new)
)
