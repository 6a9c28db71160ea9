SELECT * FROM clean_orders WHERE order_status <> 'delivered' AND order_status <> 'cancelled'
