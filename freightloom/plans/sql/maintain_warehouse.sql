WITH more_snapshots AS (
    SELECT * REPLACE ([0, load_seq] AS load_seq, snapshot_date::VARCHAR AS snapshot_date)
    FROM clean_inventory
    UNION ALL BY NAME SELECT * REPLACE ([1, load_seq] AS load_seq) FROM exported_inventory),
more_incidents AS (
    SELECT * REPLACE ([0, load_seq] AS load_seq) FROM raw_incidents
    UNION ALL BY NAME SELECT * REPLACE ([1, load_seq] AS load_seq) FROM exported_incidents),
products AS (
    SELECT * REPLACE (load_seq[2] AS load_seq)
    FROM {{clean_products raw_products=enlarged_products}}),
repriced AS (SELECT * FROM {{restated_products clean_products=products}}),
snapshots AS (
    SELECT * FROM {{clean_inventory raw_inventory=more_snapshots raw_products=enlarged_products}}),
loaded AS (
    SELECT * FROM {{clean_orders raw_orders=enlarged_orders raw_products=enlarged_products
                                 raw_suppliers=enlarged_suppliers}}),
changed AS (SELECT [2, change_seq] AS load_seq, * FROM latest_order_changes),
merged AS (
    SELECT * FROM loaded ANTI JOIN changed USING (order_id)
    UNION ALL
    SELECT * FROM {{clean_orders raw_orders=changed raw_products=repriced
                                 raw_suppliers=enlarged_suppliers}}),
restated AS (
    SELECT * FROM {{fact_supply_chain clean_orders=loaded clean_products=repriced
                                      clean_inventory=snapshots raw_incidents=more_incidents}}),
facts AS (
    SELECT 1 AS stage_no, * FROM fact_supply_chain
    UNION ALL
    SELECT 2, * FROM {{fact_supply_chain clean_orders=loaded clean_products=products
                                         clean_inventory=snapshots raw_incidents=more_incidents}}
    UNION ALL
    SELECT 3, * FROM restated
    UNION ALL
    SELECT 4, * FROM restated WHERE date_sk NOT BETWEEN DATE '2025-11-03' AND DATE '2026-01-31'
    UNION ALL
    SELECT 4, * FROM {{fact_supply_chain clean_orders=merged clean_products=repriced
                                         clean_inventory=snapshots raw_incidents=more_incidents}}
    WHERE date_sk BETWEEN DATE '2025-11-03' AND DATE '2026-01-31'),
suppliers AS (
    SELECT CAST(CAST(md5(supplier_id) AS UUID) AS VARCHAR) AS supplier_sk, min(stage) AS since
    FROM (SELECT supplier_id, 1 AS stage FROM raw_suppliers
          UNION ALL SELECT supplier_id, 2 FROM enlarged_suppliers)
    GROUP BY ALL),
stages AS (
    SELECT 1 AS stage_no, 'build' AS stage_name, count(*) AS order_rows FROM clean_orders
    UNION ALL SELECT 2, 'load', count(*) FROM loaded
    UNION ALL SELECT 3, 'prices', count(*) FROM loaded
    UNION ALL SELECT 4, 'refresh', count(*) FROM merged),
known_products AS (
    SELECT CAST(CAST(md5(product_id) AS UUID) AS VARCHAR) AS product_sk, min(stage) AS since
    FROM (SELECT product_id, 1 AS stage FROM raw_products
          UNION ALL SELECT product_id, 2 FROM products UNION ALL SELECT product_id, 3 FROM repriced)
    GROUP BY ALL)
SELECT stage_no, stage_name, order_rows, count(date_sk) AS fact_row_count,
       fact_row_count - count(*) FILTER (p.since <= stage_no) AS orphan_product_keys,
       fact_row_count - count(*) FILTER (s.since <= stage_no) AS orphan_supplier_keys,
       0 AS orphan_date_keys,
       orphan_product_keys + orphan_supplier_keys = 0 AS passed,
       sum(quantity_ordered) AS total_quantity_ordered,
       sum(ifnull(shipping_cost, 0) + ifnull(cost_of_goods_sold, 0))
           FILTER (date_sk IS NOT NULL) AS total_supply_chain_cost,
       sum(gross_expected_revenue) AS total_expected_revenue,
       ifnull(sum(disruption_financial_loss), 0) AS incident_loss,
       count(*) FILTER (snapshot_stock_on_hand > 0) AS rows_with_stock
FROM stages
LEFT JOIN facts USING (stage_no)
LEFT JOIN known_products p USING (product_sk)
LEFT JOIN suppliers s USING (supplier_sk)
GROUP BY stage_no, stage_name, order_rows
