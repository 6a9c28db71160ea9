-- Each dated order with all of the fact's columns but those of incidents.
SELECT order_id, o.product_sk, supplier_sk, order_date AS date_sk,
       promised_delivery_date, actual_delivery_date,
       quantity_ordered, quantity_received, quantity_damaged, shipping_cost,
       order_status, shipping_mode, carrier_name, customs_clearance_status,
       unit_cost::DECIMAL(28, 4) * quantity_ordered AS cost_of_goods_sold,
       unit_price::DECIMAL(28, 4) * quantity_ordered AS gross_expected_revenue,
       gross_expected_revenue - cost_of_goods_sold AS gross_projected_profit,
       quantity_ordered::BIGINT - quantity_received AS warehouse_backlog_volume,
       ifnull(warehouse_backlog_volume, quantity_ordered) - ifnull(quantity_damaged, 0)
           AS net_perfect_fulfillment_volume,
       date_diff('day', order_date, actual_delivery_date) AS actual_transit_duration_days,
       date_diff('day', order_date, promised_delivery_date) AS contractual_transit_duration_days,
       (actual_transit_duration_days <= contractual_transit_duration_days)::INT
           AS binary_is_on_time,
       if(quantity_damaged > 0, 1, 0) AS binary_contains_damage,
       if(customs_clearance_status IN ('delayed', 'pending_inspection'), 1, 0)
           AS binary_customs_disrupted,
       ifnull(stock_on_hand, 0) AS snapshot_stock_on_hand,
       ifnull(stock_allocated, 0) AS snapshot_stock_allocated,
       ifnull(stock_in_transit, 0) AS snapshot_stock_in_transit,
       ifnull(maximum_capacity_stock, 0) AS snapshot_max_capacity,
       ifnull(days_of_supply_remaining, 0) AS snapshot_days_of_supply
FROM stage_orders o
LEFT JOIN clean_products p ON p.product_id = o.product_id
LEFT JOIN clean_inventory s ON s.product_id = o.product_id AND snapshot_date = order_date
