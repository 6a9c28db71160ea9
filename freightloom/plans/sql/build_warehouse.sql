WITH counts (table_name, row_count, key_count) AS (
    SELECT 'clean_products', count(*), count(DISTINCT [product_id]) FROM clean_products
    UNION ALL SELECT 'clean_suppliers', count(*), count(DISTINCT [supplier_id]) FROM clean_suppliers
    UNION ALL SELECT 'clean_orders', count(*), count(DISTINCT [order_id]) FROM clean_orders
    UNION ALL SELECT 'clean_inventory', count(*),
                     count(DISTINCT [product_id, snapshot_date::VARCHAR])
              FROM clean_inventory
    UNION ALL SELECT 'clean_incidents', count(*), count(DISTINCT [incident_id]) FROM clean_incidents
    UNION ALL SELECT 'dim_products', count(*), count(DISTINCT [product_id]) FROM dim_products
    UNION ALL SELECT 'dim_suppliers', count(*), count(DISTINCT [supplier_id]) FROM dim_suppliers
    UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_sk) FROM dim_date
    UNION ALL SELECT 'fact_supply_chain', count(*), count(DISTINCT [order_id])
              FROM fact_supply_chain)
SELECT counts.*, COLUMNS('^orphan_')
FROM counts
LEFT JOIN (SELECT 'fact_supply_chain' AS table_name, * FROM orphan_audit) USING (table_name)
