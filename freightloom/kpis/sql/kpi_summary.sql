SELECT COLUMNS('^total_|_pct$|_rate$'), supply_chain_risk_index,
       ifnull(status, '⚪ EXCELLENT OPTIMAL STATE') AS supply_chain_safety_status
FROM fact_measures
JOIN risk_measures ON per_country = (grain <> '') AND NOT per_tier
WHERE grain = ''
