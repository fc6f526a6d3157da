WITH ${cleaned_records}
SELECT location, count(*) AS records, count(*) FILTER (NOT kept) AS dropped,
    count(*) FILTER (price_from_master) AS price_from_master, count(*) FILTER (total_computed) AS total_computed,
    count(*) FILTER (quantity_computed) AS quantity_computed, count(*) FILTER (price_computed) AS price_computed,
    count(*) FILTER (date_assumed) AS date_assumed,
    coalesce(sum(total_spent) FILTER (kept), 0)::DOUBLE AS revenue,
    coalesce(sum(total_spent) FILTER (kept AND total_computed), 0)::DOUBLE AS computed_revenue
FROM repaired GROUP BY location
