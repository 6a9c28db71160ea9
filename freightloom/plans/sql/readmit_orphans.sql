WITH firsts AS (
    SELECT 'raw_orders' AS table_name, load_seq, product_id, order_id, supplier_id FROM first_orders
    UNION ALL
    SELECT 'raw_inventory', load_seq, product_id, NULL, NULL FROM first_snapshots),
judged AS (
    SELECT *, CASE WHEN product_id NOT IN (SELECT product_id FROM enlarged_products)
                   THEN 'unknown_product'
                   WHEN table_name = 'raw_orders'
                        AND supplier_id NOT IN (SELECT supplier_id FROM enlarged_suppliers)
                   THEN 'unknown_supplier'
                   ELSE 'readmitted' END AS outcome
    FROM firsts
    WHERE product_id NOT IN (SELECT product_id FROM raw_products)
       OR table_name = 'raw_orders' AND supplier_id NOT IN (SELECT supplier_id FROM raw_suppliers))
SELECT j.*, count(date_sk) AS fact_rows, sum(gross_expected_revenue) AS recovered_revenue
FROM judged j
LEFT JOIN fact_with_late_masters f
       ON f.order_id IS NOT DISTINCT FROM j.order_id
      AND table_name = 'raw_orders' AND outcome = 'readmitted'
GROUP BY ALL
