SELECT CAST(CAST(md5(product_id) AS UUID) AS VARCHAR) AS product_sk,
       * EXCLUDE (load_seq, supplier_id),
       CAST(CAST(md5(supplier_id) AS UUID) AS VARCHAR) AS supplier_sk,
       supplier_id
FROM clean_products
