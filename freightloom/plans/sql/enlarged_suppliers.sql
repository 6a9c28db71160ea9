SELECT supplier_id FROM clean_suppliers UNION ALL SELECT supplier_id FROM exported_suppliers
