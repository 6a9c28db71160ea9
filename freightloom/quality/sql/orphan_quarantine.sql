WITH broken AS (
    SELECT 'raw_orders' AS table_name, load_seq, 'product_id' AS column_name,
           product_id AS key_value
    FROM first_orders ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_orders', load_seq, 'supplier_id', supplier_id
    FROM first_orders ANTI JOIN raw_suppliers USING (supplier_id)
    UNION ALL SELECT 'raw_inventory', load_seq, 'product_id', product_id
    FROM first_snapshots ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_products', load_seq, 'supplier_id', supplier_id
    FROM clean_products ANTI JOIN raw_suppliers USING (supplier_id)
    UNION ALL SELECT 'raw_incidents', load_seq, 'order_id', order_id
    FROM clean_incidents ANTI JOIN raw_orders USING (order_id))
SELECT *, if(key_value IS NULL, 'null_key', 'unknown_key') AS reason FROM broken
