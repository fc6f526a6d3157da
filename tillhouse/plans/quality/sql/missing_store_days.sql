WITH ${cleaned_records},
${period_calendar},
active AS (
    SELECT DISTINCT location, date FROM standardized JOIN calendar ON date = transaction_date
    WHERE NOT date_assumed AND location <> 'Unknown'
),
gaps AS (SELECT location, date + 1 AS gap_start, lead(date) OVER (PARTITION BY location ORDER BY date) - 1 AS gap_end FROM active)
SELECT location, gap_start, gap_end, count(*)::INTEGER AS gap_days, (count(*) FILTER (is_weekday AND NOT is_holiday))::INTEGER AS working_days
FROM gaps JOIN calendar ON date BETWEEN gap_start AND gap_end
GROUP BY location, gap_start, gap_end HAVING count(*) >= 3
