records AS (SELECT *, 0 AS scope FROM pos_records),
${cleaning}
