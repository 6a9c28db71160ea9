-- Each fact row with all attributes of its product, supplier and date.
SELECT *
FROM fact_supply_chain
LEFT JOIN dim_products USING (product_sk)
LEFT JOIN dim_suppliers USING (supplier_sk)
LEFT JOIN dim_date USING (date_sk)
