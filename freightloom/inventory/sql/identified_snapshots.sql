SELECT * FROM clean_inventory WHERE product_id IS NOT NULL AND snapshot_date IS NOT NULL
