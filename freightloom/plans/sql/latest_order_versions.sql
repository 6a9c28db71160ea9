SELECT * FROM first_orders ANTI JOIN latest_order_changes USING (order_id)
UNION ALL BY NAME
SELECT * FROM {{orders_with_dates raw_orders=latest_order_changes}}
