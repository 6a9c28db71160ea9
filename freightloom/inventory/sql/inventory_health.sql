SELECT product_id, snapshot_date, DATE '2025-12-31' - snapshot_date AS age_days,
       stock_on_hand::BIGINT - stock_allocated AS available_units,
       available_units + stock_in_transit AS position_units,
       unit_cost::DECIMAL(28, 4) * stock_on_hand AS stock_value,
       CASE WHEN available_units <= 0 THEN 'stockout'
            WHEN available_units < safety_stock_level THEN 'below_safety'
            WHEN position_units <= reorder_point THEN 'reorder'
            WHEN stock_on_hand > maximum_capacity_stock THEN 'overstock' ELSE 'ok' END AS health
FROM clean_inventory JOIN clean_products USING (product_id)
WHERE snapshot_date <= DATE '2025-12-31'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY product_id)
