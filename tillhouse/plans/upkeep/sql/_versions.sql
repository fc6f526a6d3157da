-- From snapshots: old and new, the two versions that each reload compares.
${reloads},
old AS (SELECT snapshot_time, snapshots.* EXCLUDE (ingest_datetime) FROM reloads JOIN snapshots ON ingest_datetime = earlier_time),
new AS (SELECT snapshot_time, snapshots.* EXCLUDE (ingest_datetime) FROM reloads JOIN snapshots ON ingest_datetime = snapshot_time)
