WITH ${cleaned_snapshots},
scopes AS (SELECT DISTINCT scope FROM records),
${table_measures},
${reloads},
events AS (
    SELECT scope AS snapshot_time, 'published' AS event, scope FROM scopes
    UNION ALL
    SELECT snapshot_time, unnest(['stopped', 'rolled_back']), earlier_time FROM reloads
    WHERE snapshot_time = (SELECT max(scope) FROM scopes)
)
SELECT snapshot_time, event, table_name, scope AS visible_snapshot, row_count, items_sold, revenue
FROM events JOIN table_measures USING (scope)
