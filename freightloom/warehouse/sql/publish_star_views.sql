WITH counts AS (
    SELECT 'stage_products' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM stage_products
    UNION ALL BY NAME
    SELECT 'stage_suppliers' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM stage_suppliers
    UNION ALL BY NAME
    SELECT 'stage_orders' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM stage_orders
    UNION ALL BY NAME
    SELECT 'dim_products' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'dim_suppliers' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_suppliers
    UNION ALL BY NAME
    SELECT 'dim_date' AS view_name, count(*) AS row_count, count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_supply_chain' AS view_name, count(*) AS row_count, count(COLUMNS(*))
    FROM fact_supply_chain)
SELECT view_name, column_name, row_count, filled_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (view_name, row_count))
      INTO NAME column_name VALUE filled_rows)
