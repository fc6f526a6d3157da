-- From records: all steps of cleaning. Master prices are learned separately for each value of scope.
${standardizing},
master_prices AS (SELECT scope, item, quantile_disc(price_per_unit, 0.5) AS master_price FROM priced GROUP BY scope, item),
${repairing}
