SELECT load_seq, f[1] AS product_id, f[2] AS product_name, f[3] AS product_category,
       f[4] AS product_sub_category, f[5] AS brand_name, f[6]::DECIMAL(18, 4) AS unit_cost,
       f[7]::DECIMAL(18, 4) AS unit_price, f[8]::INT AS reorder_point,
       f[9]::INT AS safety_stock_level,
       f[10]::INT AS lead_time_days, f[11]::BOOLEAN AS is_perishable, f[12] AS storage_requirement,
       f[13]::DECIMAL(18, 4) AS weight_kg, f[14] AS dimensions_cm, f[15] AS supplier_id
FROM judged_lines WHERE source_table = 'products' AND outcome = 'accepted'
