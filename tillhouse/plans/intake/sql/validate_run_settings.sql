WITH ${runs}
SELECT run_id, status, start_day, end_day, CASE WHEN status = 'valid' THEN (end_day - start_day + 1)::INTEGER END AS calendar_days
FROM runs
