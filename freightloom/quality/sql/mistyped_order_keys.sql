WITH ids AS (
    SELECT 'product_id' AS column_name, product_id AS id, true AS in_master FROM raw_products
    UNION ALL SELECT 'supplier_id', supplier_id, true FROM raw_suppliers
    UNION ALL SELECT 'product_id', product_id, false FROM raw_orders
    UNION ALL SELECT 'supplier_id', supplier_id, false FROM raw_orders),
spellings AS (
    SELECT column_name, id, bool_or(in_master) AS known, count(*) AS row_count,
           regexp_replace(regexp_replace(upper(id), '[^\pL\pN]', '', 'g'),
                          '0*(\d+)', '\1', 'g') AS likeness
    FROM ids WHERE id IS NOT NULL GROUP BY column_name, id)
SELECT used.column_name, used.id AS key_value, used.row_count, count(master.id) AS candidates,
       if(candidates = 1, max(master.id), NULL) AS suggested_id
FROM spellings used
LEFT JOIN spellings master
       ON master.known AND master.column_name = used.column_name
      AND master.likeness = used.likeness AND master.likeness <> ''
WHERE NOT used.known
GROUP BY 1, 2, 3
