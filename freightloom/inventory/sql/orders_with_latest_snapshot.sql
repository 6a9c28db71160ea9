SELECT order_id, o.product_id, order_date, snapshot_date,
       order_date - snapshot_date AS snapshot_age_days,
       stock_on_hand, stock_allocated, stock_in_transit
FROM stage_orders o
ASOF LEFT JOIN identified_snapshots s ON s.product_id = o.product_id AND snapshot_date <= order_date
