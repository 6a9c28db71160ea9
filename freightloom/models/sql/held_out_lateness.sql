SELECT order_id, (actual_delivery_date > promised_delivery_date)::INT AS is_late
FROM stage_orders
WHERE promised_delivery_date IS NOT NULL AND order_date >= DATE '2025-01-01'
