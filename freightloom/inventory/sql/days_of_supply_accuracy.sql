WITH counted AS (
    SELECT s.*, (lag(s.stock_on_hand) OVER by_day - s.stock_on_hand)
                / (s.snapshot_date - lag(s.snapshot_date) OVER by_day) AS used
    FROM identified_snapshots s JOIN raw_inventory r USING (load_seq)
    WHERE r.stock_on_hand >= 0
    WINDOW by_day AS (PARTITION BY s.product_id ORDER BY s.snapshot_date)),
errors AS (
    SELECT s.snapshot_date,
           max(s.days_of_supply_remaining) - max(s.stock_on_hand) / nullif(avg(later.used), 0) AS error
    FROM counted s
    LEFT JOIN counted later ON later.product_id = s.product_id AND later.used >= 0
                           AND later.snapshot_date - s.snapshot_date BETWEEN 1 AND 28
    WHERE s.stock_on_hand > 0 AND s.days_of_supply_remaining >= 0
    GROUP BY s.product_id, s.snapshot_date)
SELECT strftime(snapshot_date, '%Y-%m') AS financial_period_code,
       count(error) AS snapshots, count(*) - count(error) AS unknown_cover,
       avg(error) AS bias_days, avg(abs(error)) AS mean_error_days
FROM errors
GROUP BY ALL
