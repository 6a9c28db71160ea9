WITH costliest AS (
    SELECT order_id, impact_level, root_cause_category,
           count(*) OVER (PARTITION BY order_id) AS incidents,
           sum(financial_loss_amount) OVER (PARTITION BY order_id) AS loss
    FROM clean_incidents
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY ifnull(financial_loss_amount, 0) DESC, incident_id NULLS LAST) = 1)
SELECT o.*,
       ifnull(loss, 0) AS disruption_financial_loss,
       ifnull(impact_level, 'no_incident') AS disruption_severity_index,
       ifnull(root_cause_category, 'compliant') AS disruption_root_cause,
       ifnull(incidents, 0) AS incident_count
FROM orders_with_figures o
LEFT JOIN costliest i ON i.order_id = o.order_id
