-- Lists the rules of tables that have rows.
WITH checks AS (
    SELECT table_name, column_name, load_seq, 'missing' AS rule_name,
           ifnull(trim(value, ' '), '') = '' AS fails
    FROM raw_cells WHERE regexp_matches(column_name, '_(id|date)$')
    UNION ALL SELECT table_name, column_name, load_seq, 'unreadable',
                     trim(value, ' ') <> '' AND day IS NULL
    FROM raw_cells WHERE ends_with(column_name, '_date')
    UNION ALL SELECT table_name, column_name, load_seq, 'negative', starts_with(value, '-')
    FROM raw_cells WHERE value_type NOT IN ('VARCHAR', 'BOOLEAN')
    UNION ALL SELECT 'raw_products', 'weight_kg', load_seq, 'out_of_range', weight_kg <= 0
    FROM raw_products
    UNION ALL SELECT 'raw_suppliers',
        unnest(['supplier_rating', 'risk_score', 'on_time_delivery_rate']),
        load_seq, 'out_of_range',
        unnest([supplier_rating NOT BETWEEN 1 AND 5, risk_score NOT BETWEEN 0 AND 100,
                on_time_delivery_rate NOT BETWEEN 0 AND 1])
    FROM raw_suppliers
    UNION ALL SELECT 'raw_orders',
        unnest(['promised_delivery_date', 'actual_delivery_date', 'quantity_damaged']),
        load_seq, unnest(['before_order', 'before_order', 'exceeds_ordered']),
        unnest([promised_delivery_date < order_date, actual_delivery_date < order_date,
                quantity_damaged > quantity_ordered])
    FROM orders_with_dates)
SELECT table_name, column_name, rule_name, count(*) FILTER (fails) AS failed_rows,
       min(load_seq) FILTER (fails) AS first_load_seq,
       rule_name = 'unreadable' AND failed_rows > 0 AS blocking
FROM checks
GROUP BY table_name, column_name, rule_name
