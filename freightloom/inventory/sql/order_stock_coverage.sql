SELECT o.load_seq, order_id, o.product_id, order_date, quantity_ordered,
       greatest(stock_on_hand::BIGINT - stock_allocated, 0) AS available_units,
       (sum(quantity_ordered)
           OVER (PARTITION BY o.product_id, order_date ORDER BY o.load_seq))::BIGINT
           - quantity_ordered AS units_before,
       greatest(least(available_units - units_before, quantity_ordered), 0) AS covered_units,
       quantity_ordered - covered_units AS short_units
FROM demand_orders o
JOIN clean_inventory s ON s.product_id = o.product_id AND snapshot_date = order_date
