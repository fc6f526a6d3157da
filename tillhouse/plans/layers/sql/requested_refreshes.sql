WITH ${runs},
records AS (
    SELECT pos_records.*, source_path_sales AS scope
    FROM pos_records JOIN (SELECT DISTINCT source_path_sales FROM valid_runs) ON starts_with(file_name, source_path_sales)
),
${cleaning},
days AS (SELECT DISTINCT transaction_date AS date FROM clean),
${calendar}
SELECT run_id, year, month_name, day_of_week, is_holiday, holiday_name, sum(quantity)::BIGINT AS total_items_sold,
    sum(total_spent)::DOUBLE AS total_revenue, count(transaction_id) AS total_transactions
FROM valid_runs
JOIN clean ON scope = source_path_sales AND transaction_date BETWEEN start_day AND end_day
JOIN calendar ON date = transaction_date
GROUP BY ALL
