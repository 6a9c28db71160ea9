WITH RECURSIVE reach AS (
    SELECT DISTINCT supplier_id, supplier_id AS origin FROM supply_links
    UNION
    SELECT there.supplier_id, origin
    FROM reach
    JOIN supply_links here USING (supplier_id)
    JOIN supply_links there USING (product_id)
    WHERE there.supplier_id > origin),
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) = 1 AS sole
    FROM supply_links
    JOIN (SELECT supplier_id, min(origin) AS cluster_id FROM reach GROUP BY ALL)
        USING (supplier_id)),
sizes AS (
    SELECT cluster_id, count(DISTINCT supplier_id) AS cluster_suppliers,
           count(DISTINCT product_id) AS cluster_products
    FROM members GROUP BY ALL)
SELECT supplier_id, cluster_id, cluster_suppliers, cluster_products,
       count(*) FILTER (sole) AS sole_source_products
FROM members JOIN sizes USING (cluster_id)
GROUP BY ALL
