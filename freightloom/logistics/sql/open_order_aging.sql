SELECT supplier_id,
       CASE WHEN overdue > 90 THEN 'over_90'
            WHEN overdue > 30 THEN '31_90'
            WHEN overdue > 0 THEN '1_30'
            WHEN overdue <= 0 THEN 'not_due'
            ELSE 'no_promise' END AS age_band,
       count(*) AS order_count, sum(units)::BIGINT AS open_units,
       sum(units * ifnull(unit_cost, 0)::DECIMAL(38, 4)) AS open_value,
       min(order_date) AS oldest_order_date
FROM (SELECT o.*, unit_cost, DATE '2025-12-31' - promised_delivery_date AS overdue,
             greatest(ifnull(quantity_ordered, 0)::BIGINT - ifnull(quantity_received, 0), 0)
                 AS units
      FROM active_orders o LEFT JOIN clean_products p ON p.product_id = o.product_id)
WHERE order_date IS NULL OR order_date <= DATE '2025-12-31'
GROUP BY ALL
