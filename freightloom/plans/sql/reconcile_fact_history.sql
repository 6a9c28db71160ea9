WITH held AS (SELECT * FROM incremental_fact_refresh),
due AS (SELECT * FROM {{fact_supply_chain first_orders=latest_order_versions}}),
differing AS (
    SELECT order_id, array_to_string(list_sort(list(DISTINCT strftime(date_sk, '%Y-%m'))), ',') AS months
    FROM ((FROM held EXCEPT ALL FROM due) UNION ALL (FROM due EXCEPT ALL FROM held))
    GROUP BY order_id),
sides AS (
    SELECT order_id, count(*) FILTER (side = -1) AS stored_rows, count(*) FILTER (side = 1) AS true_rows,
           count(DISTINCT date_sk) FILTER (side = -1) AS stored_dates,
           ifnull(sum(side * quantity_ordered::BIGINT), 0) AS quantity_gap,
           ifnull(sum(if(side = 1, gross_expected_revenue, -gross_expected_revenue)), 0) AS revenue_gap
    FROM (SELECT *, -1 AS side FROM held UNION ALL SELECT *, 1 FROM due)
    GROUP BY order_id)
SELECT s.* EXCLUDE (stored_dates), months, true_rows AS rows_after,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN true_rows = 0 THEN 'surplus'
            WHEN stored_dates = 2 THEN 'doubled' ELSE 'stale' END AS drift
FROM sides s JOIN differing d ON s.order_id IS NOT DISTINCT FROM d.order_id
