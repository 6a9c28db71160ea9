SELECT * EXCLUDE (on_time_delivery_rate),
       CASE WHEN risk_score <= 25 THEN 'Low Risk Tier'
            WHEN risk_score <= 65 THEN 'Medium Risk Operational Tier'
            ELSE 'High Strategic Risk Tier' END AS risk_category,
       CASE WHEN on_time_delivery_rate >= 0.96 THEN 'Elite Gold Vendor'
            WHEN on_time_delivery_rate >= 0.88 THEN 'Standard Silver Vendor'
            ELSE 'Restricted Bronze Vendor' END AS supplier_tier
FROM stage_suppliers
