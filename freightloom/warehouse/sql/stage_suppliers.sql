SELECT CAST(CAST(md5(supplier_id) AS UUID) AS VARCHAR) AS supplier_sk, * EXCLUDE (load_seq)
FROM clean_suppliers
