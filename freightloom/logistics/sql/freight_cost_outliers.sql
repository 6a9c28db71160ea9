SELECT order_id, product_id, shipping_mode, carrier_name, shipping_cost,
       shipping_cost::DOUBLE / quantity_ordered AS cost_per_unit,
       count(*) OVER peers AS peer_orders,
       median(shipping_cost::DOUBLE / quantity_ordered) OVER peers AS median_cost_per_unit
FROM stage_orders
WHERE product_id IS NOT NULL AND shipping_cost > 0 AND quantity_ordered > 0
WINDOW peers AS (PARTITION BY product_id, shipping_mode)
QUALIFY peer_orders >= 10 AND cost_per_unit > 5 * median_cost_per_unit
