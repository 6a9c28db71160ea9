SELECT * REPLACE (
    greatest(stock_on_hand, 0) AS stock_on_hand,
    greatest(stock_allocated, 0) AS stock_allocated,
    greatest(stock_in_transit, 0) AS stock_in_transit)
FROM first_snapshots
WHERE (product_id NOT IN (SELECT product_id FROM raw_products)) IS NOT TRUE
