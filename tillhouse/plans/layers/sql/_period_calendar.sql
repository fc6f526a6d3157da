days AS (SELECT DATE '2024-01-01' + range::INTEGER AS date FROM range(731)),
${calendar}
