bounds AS (
    SELECT run_id, bound,
        regexp_extract(text, '(?s)^[ \t-\r]*([0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?)[ \t-\r]*$', 1) AS day_text,
        CASE WHEN day_text >= '0001'
            THEN TRY_CAST(regexp_extract(regexp_extract(day_text, '^[0-9-]+') || '-1-1', '^[0-9]+-[0-9]+-[0-9]+') AS DATE)
        END AS day
    FROM (SELECT run_id, unnest(['start', 'end']) AS bound, unnest([start_date, end_date]) AS text FROM refresh_runs)
),
runs AS (
    SELECT run_id, source_path_sales, first.day AS start_day, last.day AS end_day,
        CASE WHEN coalesce(trim(source_path_sales, ' '), '') = '' THEN 'missing_path'
            WHEN first.day IS NULL THEN 'bad_start'
            WHEN last.day IS NULL THEN 'bad_end'
            WHEN first.day > last.day THEN 'reversed'
            ELSE 'valid' END AS status
    FROM refresh_runs JOIN bounds AS first USING (run_id) JOIN bounds AS last USING (run_id)
    WHERE first.bound = 'start' AND last.bound = 'end'
),
valid_runs AS (SELECT * FROM runs WHERE status = 'valid')
