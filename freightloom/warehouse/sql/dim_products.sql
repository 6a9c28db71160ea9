SELECT product_sk, product_id, product_name, product_category, product_sub_category, brand_name,
       unit_cost, unit_price, is_perishable, storage_requirement, reorder_point,
       safety_stock_level, lead_time_days, weight_kg, dimensions_cm,
       CASE WHEN price < 50 THEN 'Budget Tier'
            WHEN price < 250 THEN 'Mid-Range Tier'
            ELSE 'Premium Tier' END AS price_tier,
       CASE WHEN cost > 0 AND price - cost > 0.4 * cost THEN 'High Margin Profile'
            WHEN cost > 0 AND price - cost > 0.15 * cost THEN 'Medium Margin Profile'
            ELSE 'Low Margin Profile' END AS margin_category
FROM (SELECT *, unit_cost::DECIMAL(30, 4) AS cost, unit_price::DECIMAL(30, 4) AS price
      FROM stage_products)
