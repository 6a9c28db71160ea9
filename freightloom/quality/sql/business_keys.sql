-- The business key of every raw row, and the load_seq of the row that is kept for it.
SELECT *, min(load_seq) OVER (PARTITION BY table_name, business_id, snapshot_date) AS kept_load_seq
FROM (
    SELECT 'raw_inventory' AS table_name, load_seq, product_id AS business_id, snapshot_date
    FROM inventory_with_dates
    UNION ALL SELECT 'raw_products', load_seq, product_id, NULL FROM raw_products
    UNION ALL SELECT 'raw_suppliers', load_seq, supplier_id, NULL FROM raw_suppliers
    UNION ALL SELECT 'raw_orders', load_seq, order_id, NULL FROM raw_orders
    UNION ALL SELECT 'raw_incidents', load_seq, incident_id, NULL FROM raw_incidents)
