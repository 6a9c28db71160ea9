SELECT * FROM fact_supply_chain
WHERE date_sk NOT BETWEEN DATE '2025-11-03' AND DATE '2026-01-31'
UNION ALL
SELECT * FROM {{fact_supply_chain first_orders=latest_order_versions}}
WHERE date_sk BETWEEN DATE '2025-11-03' AND DATE '2026-01-31'
