SELECT * FROM clean_orders
WHERE order_date IS NOT NULL AND quantity_ordered > 0 AND order_status IS DISTINCT FROM 'cancelled'
