SELECT * FROM orders_with_dates
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY order_id)
