SELECT * FROM inventory_with_dates
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY product_id, snapshot_date)
