SELECT DISTINCT * FROM order_changes
WHERE order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_seq DESC) = 1
