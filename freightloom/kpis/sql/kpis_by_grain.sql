SELECT calendar_year, 'fact' AS grain, fact_rows, COLUMNS('^total_|_pct$|_rate$')
FROM fact_measures m WHERE m.grain = 'year'
UNION ALL
SELECT calendar_year, 'order', fact_rows, COLUMNS('^total_|_pct$|_rate$')
FROM {{fact_measures fact_supply_chain=order_grain_fact}} m WHERE m.grain = 'year'
