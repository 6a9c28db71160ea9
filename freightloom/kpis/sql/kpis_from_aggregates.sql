SELECT calendar_year, supplier_country, fact_rows, COLUMNS('^total_|_pct$|_rate$')
FROM fact_measures WHERE grain = 'country year'
