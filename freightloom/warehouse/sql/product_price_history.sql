WITH versions AS (
    SELECT product_id, NULL AS changed_at, NULL AS change_seq, unit_cost, unit_price
    FROM clean_products
    UNION
    SELECT product_id, changed_at, change_seq, greatest(unit_cost, 0), greatest(unit_price, 0)
    FROM product_changes),
starts AS (
    SELECT * FROM versions
    WHERE product_id IS NOT NULL
    QUALIFY [unit_cost, unit_price] IS DISTINCT FROM lag([unit_cost, unit_price])
        OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, change_seq))
SELECT product_id, row_number() OVER in_order AS period_no, unit_cost, unit_price,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST, change_seq)
