-- The risk measures over all suppliers, per country, and per tier and risk category.
SELECT grouping(supplier_country) = 0 AS per_country, grouping(supplier_tier) = 0 AS per_tier,
       supplier_country AS country, supplier_tier AS tier, risk_category AS category,
       avg(risk_score) / 100 AS supply_chain_risk_index,
       CASE WHEN ifnull(supply_chain_risk_index, 0) < 0.25 THEN '⚪ EXCELLENT OPTIMAL STATE'
            WHEN supply_chain_risk_index < 0.5 THEN '🟢 STABLE'
            ELSE '🔴 HIGH ALERT' END AS status
FROM dim_suppliers
GROUP BY GROUPING SETS ((), (supplier_country), (supplier_tier, risk_category))
