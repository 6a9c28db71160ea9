SELECT shipping_mode,
       customs_clearance_status IN ('delayed', 'pending_inspection') AS customs_disrupted,
       count(*) AS order_count,
       quantile_cont(days, 0.5) AS p50_days, quantile_cont(days, 0.9) AS p90_days,
       quantile_cont(days, 0.99) AS p99_days, max(days) AS max_days,
       count(*) FILTER (delay > 0) AS late_orders, avg(delay) FILTER (delay > 0) AS mean_days_late
FROM (SELECT *, actual_delivery_date - order_date AS days,
             actual_delivery_date - promised_delivery_date AS delay
      FROM stage_orders)
WHERE days >= 0
GROUP BY ALL
