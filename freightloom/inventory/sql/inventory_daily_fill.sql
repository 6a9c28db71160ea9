WITH days AS (
    SELECT product_id,
           unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
               AS stock_date
    FROM identified_snapshots GROUP BY product_id)
SELECT d.product_id, stock_date, snapshot_date AS source_date, stock_on_hand, stock_allocated,
       stock_in_transit, days_of_supply_remaining, snapshot_date <> stock_date AS is_filled
FROM days d
ASOF JOIN identified_snapshots s ON s.product_id = d.product_id AND snapshot_date <= stock_date
