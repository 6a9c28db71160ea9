WITH weekly AS (
    SELECT product_id, date_trunc('week', order_date)::DATE AS week_start,
           sum(quantity_ordered)::BIGINT AS units
    FROM demand_orders WHERE product_id IS NOT NULL GROUP BY ALL),
due AS (
    SELECT product_id, DATE '2025-12-01' + unnest([0, 7, 14, 21]) AS ahead,
           ifnull(max(units) FILTER (week_start = DATE '2025-11-24'), 0) AS naive_units
    FROM weekly
    WHERE DATE '2025-12-01' - week_start BETWEEN 7 AND 91
    GROUP BY product_id)
SELECT due.product_id, ahead AS week_start, ifnull(units, 0) AS actual_units, naive_units
FROM due LEFT JOIN weekly ON weekly.product_id = due.product_id AND weekly.week_start = ahead
