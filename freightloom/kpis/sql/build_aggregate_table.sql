SELECT financial_period_code, product_category, supplier_country, order_status,
       fact_rows, on_time_rows, perfect_rows, COLUMNS('^total_')
FROM fact_measures WHERE grain = 'country month status category'
