WITH repaired AS (
    SELECT load_seq,
           if(promised_delivery_date < order_date, order_date + 7, promised_delivery_date)
               AS promised,
           if(actual_delivery_date < order_date, promised, actual_delivery_date) AS actual
    FROM first_orders)
SELECT order_id, order_date, promised AS promised_delivery_date, actual AS actual_delivery_date,
       (actual <= promised)::INT AS binary_is_on_time,
       promised IS DISTINCT FROM c.promised_delivery_date
           OR actual IS DISTINCT FROM c.actual_delivery_date AS differs_from_default
FROM clean_orders c JOIN repaired USING (load_seq)
WHERE order_date IS NOT NULL
