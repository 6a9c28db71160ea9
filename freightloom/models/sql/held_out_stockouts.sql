WITH counted AS (
    SELECT s.* FROM identified_snapshots s JOIN raw_inventory r USING (load_seq)
    WHERE r.stock_on_hand >= 0)
SELECT product_id, snapshot_date,
       (SELECT max((later.stock_on_hand = 0)::INT) FROM counted later
        WHERE later.product_id = today.product_id
          AND later.snapshot_date - today.snapshot_date BETWEEN 1 AND 7) AS runs_out
FROM counted today
WHERE stock_on_hand > 0 AND snapshot_date >= DATE '2025-01-01'
