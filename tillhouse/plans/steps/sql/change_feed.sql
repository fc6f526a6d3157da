WITH ${cleaned_snapshots},
sales AS (
    SELECT transaction_id, item, quantity, price_per_unit::DOUBLE AS price_per_unit, total_spent::DOUBLE AS total_spent,
        payment_method, location, transaction_date, age
    FROM clean
    JOIN (SELECT scope, row_number() OVER (ORDER BY scope DESC) AS age FROM (SELECT DISTINCT scope FROM records)) USING (scope)
),
old AS (SELECT * EXCLUDE (age) FROM sales WHERE age = 2),
new AS (SELECT * EXCLUDE (age) FROM sales WHERE age = 1)
SELECT 'insert' AS change_type, * FROM (FROM new EXCEPT ALL FROM old)
UNION ALL
SELECT 'delete', * FROM (FROM old EXCEPT ALL FROM new)
