SELECT p.product_id, if(known.product_id IS NULL, 'insert', 'update') AS change_kind,
       p.unit_cost, p.unit_price, price_tier, margin_category, count(date_sk) AS fact_rows,
       sum(gross_expected_revenue) AS old_revenue,
       sum(p.unit_price::DECIMAL(28, 4) * quantity_ordered) AS new_revenue,
       sum(gross_projected_profit) AS old_profit,
       new_revenue - sum(p.unit_cost::DECIMAL(28, 4) * quantity_ordered) AS new_profit
FROM {{dim_products raw_products=latest_product_changes}} p
LEFT JOIN clean_products known ON known.product_id = p.product_id
LEFT JOIN fact_supply_chain USING (product_sk)
GROUP BY 1, 2, 3, 4, 5, 6
