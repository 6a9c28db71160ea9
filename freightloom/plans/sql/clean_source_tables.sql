WITH sizes (table_name, raw_rows, unique_rows, with_product, clean_rows) AS (
    SELECT 'raw_products', (SELECT count(*) FROM raw_products), count(*), count(*), count(*)
    FROM clean_products
    UNION ALL
    SELECT 'raw_suppliers', (SELECT count(*) FROM raw_suppliers), count(*), count(*), count(*)
    FROM clean_suppliers
    UNION ALL
    SELECT 'raw_incidents', (SELECT count(*) FROM raw_incidents), count(*), count(*), count(*)
    FROM clean_incidents
    UNION ALL
    SELECT 'raw_orders', (SELECT count(*) FROM raw_orders), count(*),
           count(*) FILTER ((product_id NOT IN (SELECT product_id FROM raw_products)) IS NOT TRUE),
           (SELECT count(*) FROM clean_orders)
    FROM first_orders
    UNION ALL
    SELECT 'raw_inventory', (SELECT count(*) FROM raw_inventory), count(*),
           count(*) FILTER ((product_id NOT IN (SELECT product_id FROM raw_products)) IS NOT TRUE),
           (SELECT count(*) FROM clean_inventory)
    FROM first_snapshots)
SELECT table_name, raw_rows, raw_rows - unique_rows AS duplicates_removed,
       unique_rows - with_product AS unknown_product_removed,
       with_product - clean_rows AS unknown_supplier_removed, clean_rows
FROM sizes
