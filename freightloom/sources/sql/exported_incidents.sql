SELECT load_seq, f[1] AS incident_id, f[2] AS order_id, f[3] AS incident_date,
       f[4]::DECIMAL(18, 4) AS financial_loss_amount, f[5] AS impact_level,
       f[6] AS root_cause_category
FROM judged_lines WHERE source_table = 'delivery_incidents' AND outcome = 'accepted'
