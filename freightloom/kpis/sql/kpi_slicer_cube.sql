SELECT NOT contains(grain, 'country') AS all_countries,
       NOT contains(grain, 'year') AS all_years,
       NOT contains(grain, 'status') AS all_statuses,
       supplier_country, calendar_year, order_status, fact_rows,
       COLUMNS('^total_|_pct$|_rate$'), supply_chain_risk_index,
       ifnull(status, '⚪ EXCELLENT OPTIMAL STATE') AS supply_chain_safety_status
FROM fact_measures
LEFT JOIN risk_measures ON NOT per_tier AND per_country = contains(grain, 'country')
                       AND country IS NOT DISTINCT FROM supplier_country
WHERE regexp_full_match(grain, '(country|year|status| )*') AND fact_rows > 0
