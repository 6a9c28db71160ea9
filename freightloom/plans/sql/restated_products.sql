SELECT * FROM clean_products ANTI JOIN latest_product_changes USING (product_id)
UNION ALL BY NAME
SELECT * FROM {{clean_products raw_products=latest_product_changes}}
