SELECT order_id, product_id, supplier_id,
       CAST(CAST(md5(product_id) AS UUID) AS VARCHAR) AS product_sk,
       CAST(CAST(md5(supplier_id) AS UUID) AS VARCHAR) AS supplier_sk,
       * EXCLUDE (load_seq, order_id, product_id, supplier_id)
FROM clean_orders
WHERE order_date IS NOT NULL
