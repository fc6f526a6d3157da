WITH ${cleaned_records},
${period_calendar},
daily AS (SELECT location, transaction_date AS day, sum(total_spent) AS earned FROM period_sales GROUP BY ALL),
compared_days AS (
    SELECT holiday.date, holiday.holiday_name, other.date AS day
    FROM calendar AS holiday JOIN calendar AS other
        ON other.date = holiday.date OR (abs(other.date - holiday.date) IN (7, 14, 21, 28) AND NOT other.is_holiday)
    WHERE holiday.is_holiday
)
SELECT location, date, holiday_name, coalesce(sum(earned) FILTER (day = date), 0)::DOUBLE AS holiday_revenue,
    (count(*) - 1)::INTEGER AS baseline_days, coalesce(sum(earned) FILTER (day <> date), 0)::DOUBLE / (count(*) - 1) AS baseline_revenue,
    CASE WHEN baseline_revenue > 0 THEN holiday_revenue / baseline_revenue END AS uplift_ratio
FROM (SELECT location, unnest(days, recursive := true) FROM (SELECT DISTINCT location, (SELECT list(compared_days) FROM compared_days) AS days FROM daily))
LEFT JOIN daily USING (location, day)
GROUP BY location, date, holiday_name
