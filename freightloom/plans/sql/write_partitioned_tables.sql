SELECT table_name, strftime(day, '%Y-%m') AS partition_month, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date, count(DISTINCT join_key) AS join_keys
FROM (SELECT 'clean_orders' AS table_name, order_date AS day, product_id AS join_key
      FROM clean_orders
      UNION ALL SELECT 'clean_inventory', snapshot_date, product_id FROM clean_inventory
      UNION ALL SELECT 'clean_incidents', NULL, order_id FROM clean_incidents)
GROUP BY ALL
