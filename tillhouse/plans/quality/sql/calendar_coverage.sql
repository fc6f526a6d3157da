WITH ${cleaned_records},
${runs},
daily AS (SELECT file_name, transaction_date, count(*) AS sales, sum(total_spent) AS revenue FROM clean GROUP BY ALL)
SELECT run_id,
    coalesce(sum(sales) FILTER (transaction_date < start_day), 0)::BIGINT AS sales_before,
    coalesce(sum(sales) FILTER (transaction_date BETWEEN start_day AND end_day), 0)::BIGINT AS sales_inside,
    coalesce(sum(sales) FILTER (transaction_date > end_day), 0)::BIGINT AS sales_after,
    coalesce(sum(revenue) FILTER (transaction_date NOT BETWEEN start_day AND end_day), 0)::DOUBLE AS omitted_revenue
FROM valid_runs LEFT JOIN daily ON starts_with(file_name, source_path_sales)
GROUP BY run_id
