WITH catalogue AS (
    SELECT product_id,
           ifnull(sum(unit_cost::DECIMAL(28, 4) * quantity_ordered), 0) AS purchase_value
    FROM clean_products LEFT JOIN demand_orders USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT *, row_number() OVER ranking AS value_rank,
       sum(purchase_value) OVER ranking AS cumulative_value,
       CASE WHEN 20 * (cumulative_value - purchase_value) < 16 * sum(purchase_value) OVER ()
            THEN 'A'
            WHEN 20 * (cumulative_value - purchase_value) < 19 * sum(purchase_value) OVER ()
            THEN 'B'
            ELSE 'C' END AS abc_class
FROM catalogue
WINDOW ranking AS (ORDER BY purchase_value DESC, product_id)
