SELECT if(load_seq[1] = 0, 'existing', 'export') AS origin, * REPLACE (load_seq[2] AS load_seq)
FROM {{clean_orders raw_orders=enlarged_orders raw_products=enlarged_products
                    raw_suppliers=enlarged_suppliers}}
