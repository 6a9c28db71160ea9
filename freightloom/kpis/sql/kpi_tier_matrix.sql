SELECT price_tier, margin_category, supplier_tier, risk_category, fact_rows, distinct_orders,
       COLUMNS('^total_|_pct$|_rate$'), supply_chain_risk_index,
       ifnull(status, '⚪ EXCELLENT OPTIMAL STATE') AS supply_chain_safety_status
FROM fact_measures
LEFT JOIN risk_measures ON tier = supplier_tier AND category = risk_category
WHERE grain = 'tiers'
