-- Every raw order row, with its date text read.
SELECT * EXCLUDE (order_date, promised_delivery_date, actual_delivery_date),
       try_cast(regexp_extract(regexp_replace(COLUMNS('_date$'), '^ *0000', '?'),
                               '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE)
FROM raw_orders
