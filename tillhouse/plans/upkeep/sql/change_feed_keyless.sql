WITH snapshots AS (FROM pos_snapshots),
${surplus}
FROM surplus
