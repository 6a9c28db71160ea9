WITH RECURSIVE states AS (
    SELECT load_seq, order_id, order_date,
           promised_delivery_date AS promised, actual_delivery_date AS actual,
           quantity_damaged > quantity_ordered OR shipping_cost < 0 AS bad_amount, 0 AS passes
    FROM first_orders
    WHERE load_seq IN (SELECT load_seq FROM clean_orders)
    UNION ALL
    SELECT load_seq, order_id, order_date,
           if(promised < order_date, order_date + 7, promised),
           if(actual < order_date, promised, actual),
           bad_amount, passes + 1
    FROM states
    WHERE (bad_amount OR promised IS NOT NULL) AND (promised < order_date OR actual < order_date))
SELECT load_seq, order_id, order_date, promised AS promised_delivery_date,
       actual AS actual_delivery_date,
       passes, ifnull(actual < order_date, false) AS still_early
FROM states
QUALIFY passes = max(passes) OVER (PARTITION BY load_seq)
