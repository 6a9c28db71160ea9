SELECT load_seq, f[1] AS supplier_id, f[2] AS supplier_name, f[3] AS supplier_category,
       f[4] AS supplier_country, f[5] AS supplier_city, f[6]::DECIMAL(18, 4) AS supplier_rating,
       f[7] AS contract_status, f[8] AS payment_terms, f[9]::INT AS risk_score,
       f[10]::INT AS lead_time_variance_days, f[11]::DECIMAL(18, 4) AS on_time_delivery_rate,
       f[12]::INT AS minimum_order_quantity
FROM judged_lines WHERE source_table = 'suppliers' AND outcome = 'accepted'
