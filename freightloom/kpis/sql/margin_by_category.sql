SELECT product_category, total_expected_revenue, total_supply_chain_cost, gross_margin_pct
FROM fact_measures WHERE grain = 'category'
