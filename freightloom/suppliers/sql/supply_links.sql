SELECT product_id, supplier_id, sum(quantity_ordered)::BIGINT AS units
FROM demand_orders
WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL
GROUP BY ALL
