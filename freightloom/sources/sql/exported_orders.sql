SELECT load_seq, file_name, line_no, f[1] AS order_id, f[2] AS product_id, f[3] AS supplier_id,
       f[4] AS order_date, f[5] AS promised_delivery_date, f[6] AS actual_delivery_date,
       f[7]::INT AS quantity_ordered, f[8]::INT AS quantity_received, f[9]::INT AS quantity_damaged,
       f[10] AS order_status, f[11] AS shipping_mode, f[12] AS carrier_name,
       f[13]::DECIMAL(18, 4) AS shipping_cost, f[14] AS tracking_number,
       f[15] AS customs_clearance_status
FROM judged_lines WHERE source_table = 'orders' AND outcome = 'accepted'
