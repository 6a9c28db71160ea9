WITH closing AS (
    SELECT product_id, strftime(snapshot_date, '%Y-%m') AS financial_period_code,
           arg_max(stock_on_hand, snapshot_date) AS units
    FROM identified_snapshots GROUP BY ALL),
bought AS (
    SELECT product_id, strftime(order_date, '%Y-%m') AS financial_period_code,
           sum(quantity_ordered)::BIGINT AS ordered
    FROM stage_orders GROUP BY ALL)
SELECT financial_period_code, product_category, count(*) AS product_count,
       sum(units)::BIGINT AS closing_units,
       sum(unit_cost::DECIMAL(38, 4) * units) AS closing_value,
       ifnull(sum(unit_cost::DECIMAL(38, 4) * ordered), 0) AS goods_cost,
       goods_cost::DOUBLE / nullif(closing_value, 0) AS turnover
FROM closing
JOIN clean_products USING (product_id)
LEFT JOIN bought USING (product_id, financial_period_code)
GROUP BY financial_period_code, product_category
