SELECT year(date_sk) AS calendar_year, product_category, price_tier, supplier_tier,
       count(*) AS fact_rows, sum(quantity_ordered) AS total_quantity_ordered,
       sum(unit_price::DECIMAL(28, 4) * quantity_ordered) AS total_expected_revenue
FROM fact_supply_chain
LEFT JOIN dim_products USING (product_sk)
LEFT JOIN dim_suppliers USING (supplier_sk)
GROUP BY ALL
