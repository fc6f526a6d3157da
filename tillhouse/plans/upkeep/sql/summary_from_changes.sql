WITH ${cleaned_snapshots},
${summary}
SELECT scope AS snapshot_time, * EXCLUDE (scope) FROM summary
