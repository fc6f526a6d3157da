-- From records: parsed, standardized and priced.
parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(quantity, '^[ \t-\r]*([+-]?[0-9]+)[ \t-\r]*$', 1) AS INTEGER) AS read_quantity,
        TRY_CAST(regexp_extract(price_per_unit, '^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$', 1)
            AS DECIMAL(18, 4))::DECIMAL(38, 4) AS read_price,
        TRY_CAST(regexp_extract(total_spent, '^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$', 1)
            AS DECIMAL(18, 4))::DECIMAL(38, 4) AS read_total,
        regexp_extract(transaction_date, '(?s)^[ \t-\r]*([0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?)[ \t-\r]*$', 1) AS day_text,
        CASE WHEN day_text >= '0001'
            THEN TRY_CAST(regexp_extract(regexp_extract(day_text, '^[0-9-]+') || '-1-1', '^[0-9]+-[0-9]+-[0-9]+') AS DATE)
        END AS read_date
    FROM records
),
standardized AS (
    SELECT scope, transaction_id, file_name, ingest_datetime,
        coalesce(trim(parsed.item, ' ') NOT IN ('ERROR', 'UNKNOWN'), false) AS named,
        CASE WHEN named THEN trim(parsed.item, ' ') ELSE 'Other' END AS item,
        read_quantity AS quantity, read_price AS price_per_unit, read_total AS total_spent,
        CASE WHEN parsed.payment_method NOT IN ('ERROR', 'UNKNOWN') THEN parsed.payment_method ELSE 'Unknown' END AS payment_method,
        CASE WHEN parsed.location NOT IN ('ERROR', 'UNKNOWN') THEN parsed.location ELSE 'Unknown' END AS location,
        coalesce(read_date, ingest_datetime::DATE) AS transaction_date,
        read_date IS NULL AS date_assumed,
        read_quantity IS NULL OR read_price IS NULL OR read_total IS NULL OR read_date IS NULL AS damaged,
        {'item': parsed.item, 'quantity': parsed.quantity, 'price_per_unit': parsed.price_per_unit,
         'total_spent': parsed.total_spent, 'payment_method': parsed.payment_method, 'location': parsed.location,
         'transaction_date': parsed.transaction_date} AS raw
    FROM parsed
),
priced AS (SELECT * FROM standardized WHERE named AND price_per_unit IS NOT NULL)
