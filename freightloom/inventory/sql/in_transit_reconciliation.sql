SELECT s.product_id, snapshot_date, stock_in_transit, count(o.load_seq) AS open_orders,
       ifnull(sum(quantity_ordered), 0)::BIGINT AS open_units,
       stock_in_transit - open_units AS unit_gap
FROM identified_snapshots s
LEFT JOIN demand_orders o
       ON o.product_id = s.product_id AND order_date <= snapshot_date
      AND ifnull(snapshot_date < actual_delivery_date, order_status IS DISTINCT FROM 'delivered')
GROUP BY 1, 2, 3
