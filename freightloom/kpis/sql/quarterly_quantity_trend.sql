SELECT calendar_year, calendar_quarter, fact_rows, total_quantity_ordered
FROM fact_measures WHERE grain = 'year quarter'
