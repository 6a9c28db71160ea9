SELECT shipping_mode, carrier_name, count(*) AS order_count,
       regr_intercept(charge, kg) AS base_fee, regr_slope(charge, kg) AS rate_per_kg,
       if(count(DISTINCT charge) > 1, pow(corr(charge, kg), 2), NULL) AS r_squared
FROM (SELECT shipping_mode, carrier_name, shipping_cost::DOUBLE AS charge,
             (weight_kg::DECIMAL(28, 4) * quantity_ordered)::DOUBLE AS kg
      FROM stage_orders JOIN clean_products USING (product_id)
      WHERE shipping_cost > 0 AND quantity_ordered > 0)
GROUP BY shipping_mode, carrier_name
HAVING count(*) >= 30 AND count(DISTINCT kg) > 1
