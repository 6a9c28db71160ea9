WITH daily AS (
    SELECT product_id, order_date, sum(quantity_ordered) AS units FROM demand_orders GROUP BY ALL),
days AS (
    SELECT product_id,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM daily GROUP BY product_id HAVING count(*) >= 2),
demand AS (
    SELECT product_id, count(*) AS span_days, avg(ifnull(units, 0)) AS m,
           stddev_samp(ifnull(units, 0)) AS s
    FROM days LEFT JOIN daily USING (product_id, order_date) GROUP BY product_id)
SELECT product_id, span_days, m AS mean_daily_units, s AS stddev_daily_units,
       1.645 * sqrt(lead_time_days * s * s + m * m * pow(ifnull(lead_time_variance_days, 0), 2))
           AS suggested_safety_stock,
       safety_stock_level
FROM demand JOIN clean_products USING (product_id) LEFT JOIN clean_suppliers USING (supplier_id)
