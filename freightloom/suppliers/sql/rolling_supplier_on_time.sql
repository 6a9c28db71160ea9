SELECT DISTINCT supplier_sk, date_sk,
       count(*) OVER (PARTITION BY supplier_sk, date_sk) AS day_rows,
       count(*) OVER recent AS window_rows,
       count(*) FILTER (binary_is_on_time = 1) OVER recent / count(*) OVER recent
           AS on_time_delivery_rate,
       ifnull(sum(quantity_damaged) OVER recent / nullif(sum(quantity_ordered) OVER recent, 0), 0)
           AS logistics_defect_rate
FROM fact_supply_chain
WHERE supplier_sk IS NOT NULL
WINDOW recent AS (PARTITION BY supplier_sk ORDER BY date_sk RANGE INTERVAL 89 DAYS PRECEDING)
