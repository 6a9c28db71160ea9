SELECT order_id, promised_delivery_date - order_date AS contract_days,
       if(actual_delivery_date >= order_date, actual_delivery_date - order_date, NULL)
           AS actual_days
FROM stage_orders
WHERE promised_delivery_date IS NOT NULL AND order_date >= DATE '2025-01-01'
