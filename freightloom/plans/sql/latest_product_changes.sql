SELECT DISTINCT change_seq AS load_seq, * EXCLUDE (change_seq, changed_at, received_at)
FROM product_changes
WHERE product_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_seq DESC) = 1
