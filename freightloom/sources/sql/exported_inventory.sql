SELECT load_seq, f[1] AS snapshot_date, f[2] AS product_id, f[3]::INT AS stock_on_hand,
       f[4]::INT AS stock_allocated, f[5]::INT AS stock_in_transit,
       f[6]::INT AS maximum_capacity_stock,
       f[7]::DECIMAL(18, 4) AS days_of_supply_remaining
FROM judged_lines WHERE source_table = 'inventory_status' AND outcome = 'accepted'
