WITH judged AS (
    SELECT *, order_date IS NOT NULL AND promised_delivery_date IS NOT NULL
              OR shipping_cost < 0 OR quantity_damaged > quantity_ordered AS repairable
    FROM first_orders
    WHERE (product_id NOT IN (SELECT product_id FROM raw_products)) IS NOT TRUE
      AND (supplier_id NOT IN (SELECT supplier_id FROM raw_suppliers)) IS NOT TRUE)
SELECT load_seq, order_id, product_id, supplier_id, order_date,
       if(repairable AND o.promised_delivery_date < order_date,
          order_date + 7, o.promised_delivery_date) AS promised_delivery_date,
       if(repairable AND o.actual_delivery_date < order_date,
          o.promised_delivery_date, o.actual_delivery_date) AS actual_delivery_date,
       quantity_ordered, quantity_received,
       if(repairable, ifnull(quantity_damaged, 0), quantity_damaged) AS quantity_damaged,
       lower(trim(order_status, ' ')) AS order_status,
       lower(trim(shipping_mode, ' ')) AS shipping_mode,
       upper(trim(carrier_name, ' ')) AS carrier_name,
       if(repairable, ifnull(shipping_cost, 0), shipping_cost) AS shipping_cost,
       tracking_number,
       ifnull(lower(trim(customs_clearance_status, ' ')), 'not_applicable')
           AS customs_clearance_status
FROM judged o
