WITH empty_days AS (
    SELECT s.product_id, s.snapshot_date, ifnull(r.stock_on_hand, -1) < 0 AS repaired,
           s.snapshot_date - (row_number()
               OVER (PARTITION BY s.product_id ORDER BY s.snapshot_date))::INT AS run
    FROM identified_snapshots s JOIN raw_inventory r USING (load_seq)
    WHERE s.stock_on_hand = 0),
episodes AS (
    SELECT product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
           count(*) AS duration_days, count(*) FILTER (repaired) AS repaired_days
    FROM empty_days GROUP BY product_id, run)
SELECT *,
       EXISTS (FROM identified_snapshots s
               WHERE s.product_id = e.product_id AND snapshot_date = end_date + 1) AS recovered,
       (SELECT count(*) FROM stage_orders o
        WHERE o.product_id = e.product_id AND order_date BETWEEN start_date AND end_date)
            AS orders_placed
FROM episodes e
