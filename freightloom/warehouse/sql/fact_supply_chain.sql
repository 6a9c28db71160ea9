SELECT o.*,
       ifnull(financial_loss_amount, 0) AS disruption_financial_loss,
       ifnull(impact_level, 'no_incident') AS disruption_severity_index,
       ifnull(root_cause_category, 'compliant') AS disruption_root_cause
FROM orders_with_figures o
LEFT JOIN clean_incidents i ON i.order_id = o.order_id
