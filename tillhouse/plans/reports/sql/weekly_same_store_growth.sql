WITH ${cleaned_records},
weekly AS (
    SELECT location, date_trunc('week', transaction_date)::DATE AS monday, sum(total_spent) AS earned
    FROM period_sales WHERE location <> 'Unknown' AND transaction_date <= DATE '2025-12-28' GROUP BY ALL
)
SELECT this.monday AS week_start, isoyear(this.monday)::INTEGER AS iso_year, week(this.monday)::INTEGER AS iso_week, count(*) AS stores,
    sum(this.earned)::DOUBLE AS revenue, sum(earlier.earned)::DOUBLE AS prior_revenue,
    CASE WHEN sum(earlier.earned) > 0 THEN sum(this.earned - earlier.earned)::DOUBLE / sum(earlier.earned)::DOUBLE END AS growth
FROM weekly AS this JOIN weekly AS earlier ON this.location = earlier.location AND this.monday - 364 = earlier.monday
GROUP BY this.monday
