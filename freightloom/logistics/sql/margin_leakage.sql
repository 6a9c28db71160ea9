SELECT product_category, shipping_mode, binary_customs_disrupted, count(*) AS order_count,
       ifnull(sum(gross_projected_profit), 0) AS projected_profit,
       ifnull(sum(shipping_cost), 0) AS freight_cost,
       ifnull(sum(unit_cost::DECIMAL(28, 4) * quantity_damaged), 0) AS damage_cost,
       sum(disruption_financial_loss) AS incident_loss,
       projected_profit - freight_cost - damage_cost - incident_loss AS remaining_profit,
       if(projected_profit > 0,
          (projected_profit - remaining_profit)::DOUBLE / projected_profit, NULL) AS leakage_share
FROM order_grain_fact JOIN dim_products USING (product_sk)
WHERE order_status IS DISTINCT FROM 'cancelled'
GROUP BY product_category, shipping_mode, binary_customs_disrupted
