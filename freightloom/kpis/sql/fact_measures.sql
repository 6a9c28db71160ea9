-- The fact measures at every grouping that a report uses, which is named in grain.
SELECT concat_ws(' ',
           if(grouping(supplier_country) = 0, 'country', NULL),
           if(grouping(calendar_year) = 0, 'year', NULL),
           if(grouping(calendar_quarter) = 0, 'quarter', NULL),
           if(grouping(financial_period_code) = 0, 'month', NULL),
           if(grouping(order_status) = 0, 'status', NULL),
           if(grouping(product_category) = 0, 'category', NULL),
           if(grouping(price_tier) = 0, 'tiers', NULL),
           if(grouping(supplier_sk) = 0, 'supplier', NULL)) AS grain,
       supplier_country, calendar_year, calendar_quarter, financial_period_code, order_status,
       product_category, price_tier, margin_category, supplier_tier, risk_category, supplier_sk,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS distinct_orders,
       sum(on_time)::BIGINT AS on_time_rows,
       sum(perfect)::BIGINT AS perfect_rows,
       sum(disruption_financial_loss) AS incident_loss,
       count(*) FILTER (snapshot_stock_on_hand > 0) AS rows_with_stock,
       sum(quantity_ordered)::BIGINT AS total_quantity_ordered,
       sum(quantity_damaged)::BIGINT AS total_units_damaged,
       sum(cost) AS total_supply_chain_cost,
       sum(gross_expected_revenue) AS total_expected_revenue,
       ifnull((total_expected_revenue - total_supply_chain_cost)::DOUBLE
              / nullif(total_expected_revenue, 0), 0) AS gross_margin_pct,
       ifnull(avg(on_time), 0) AS on_time_delivery_rate,
       ifnull(total_units_damaged / nullif(total_quantity_ordered, 0), 0) AS logistics_defect_rate,
       ifnull(avg(perfect), 0) AS perfect_order_rate
FROM fact_amounts
GROUP BY GROUPING SETS (
    CUBE (supplier_country, calendar_year, order_status),
    (calendar_year, calendar_quarter),
    (product_category),
    (calendar_year, product_category),
    (financial_period_code, order_status),
    (supplier_country, financial_period_code, order_status, product_category),
    (price_tier, margin_category, supplier_tier, risk_category),
    (supplier_sk))
