WITH ${runs}
SELECT run_id, date, strftime(date, '%Y%m%d')::INTEGER AS date_key, (date - start_day + 1)::INTEGER AS day_number
FROM (SELECT run_id, start_day, unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS date FROM valid_runs)
