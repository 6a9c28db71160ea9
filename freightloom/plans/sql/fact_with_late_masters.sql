SELECT * FROM {{fact_supply_chain raw_products=enlarged_products raw_suppliers=enlarged_suppliers}}
