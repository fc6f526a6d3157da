-- From scopes and clean: table_measures, the rows, items and revenue of the silver sales and the gold tables.
${period_calendar},
measured_rows AS (
    SELECT scope, unnest(['clean_sales', 'fact_sales']) AS table_name, quantity AS items, total_spent AS spent FROM clean
    UNION ALL SELECT scope, 'dim_item', NULL, NULL FROM clean GROUP BY scope, item, price_per_unit
    UNION ALL SELECT scope, 'dim_location', NULL, NULL FROM clean GROUP BY scope, location
    UNION ALL SELECT scope, 'sales_summary', sum(quantity), sum(total_spent)
    FROM clean JOIN calendar ON date = transaction_date GROUP BY scope, year, month_name, day_of_week, holiday_name
),
table_measures AS (
    SELECT scopes.scope, name AS table_name, count(measured_rows.scope) AS row_count,
        CASE WHEN name NOT LIKE 'dim%' THEN coalesce(sum(items), 0)::BIGINT END AS items_sold,
        CASE WHEN name NOT LIKE 'dim%' THEN coalesce(sum(spent), 0)::DOUBLE END AS revenue
    FROM scopes
    CROSS JOIN (SELECT unnest(['clean_sales', 'dim_item', 'dim_location', 'fact_sales', 'sales_summary']) AS name)
    LEFT JOIN measured_rows ON measured_rows.scope = scopes.scope AND measured_rows.table_name = name
    GROUP BY scopes.scope, name
)
