WITH carriers AS (
    SELECT supplier_country, shipping_mode, carrier_name, count(*) AS order_count,
           avg((actual_delivery_date <= promised_delivery_date)::INT) AS on_time_rate,
           avg(if(quantity_damaged > 0, 1, 0)) AS damaged_order_rate,
           sum(shipping_cost) FILTER (priced) AS freight_cost,
           sum(weight_kg::DECIMAL(28, 4) * quantity_ordered) FILTER (priced) AS freight_kg,
           freight_cost::DOUBLE / freight_kg AS cost_per_kg
    FROM (SELECT *, shipping_cost > 0 AND quantity_ordered > 0 AND price_tier IS NOT NULL AS priced
          FROM stage_orders
          LEFT JOIN dim_products USING (product_id, product_sk)
          LEFT JOIN dim_suppliers USING (supplier_id, supplier_sk))
    WHERE order_status = 'delivered'
    GROUP BY supplier_country, shipping_mode, carrier_name)
SELECT *, CASE WHEN cost_per_kg IS NOT NULL THEN 1 + (
    SELECT count(*) FROM carriers other
    WHERE other.supplier_country IS NOT DISTINCT FROM own.supplier_country
      AND other.shipping_mode IS NOT DISTINCT FROM own.shipping_mode
      AND other.cost_per_kg < own.cost_per_kg * (1 - 1e-14)) END AS cost_rank
FROM carriers own
