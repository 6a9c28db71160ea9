SELECT 'built' AS reading, * FROM revenue_by_tier
UNION ALL
SELECT 'restated', * FROM {{revenue_by_tier clean_products=restated_products}}
