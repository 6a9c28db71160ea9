SELECT 'order_changes' AS extract_name, NULL::BIGINT AS load_seq, * FROM order_changes
UNION ALL BY NAME
SELECT 'raw_orders' AS extract_name, * FROM raw_orders
