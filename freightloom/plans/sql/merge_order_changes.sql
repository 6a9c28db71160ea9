SELECT o.* EXCLUDE (load_seq), change_seq
FROM {{clean_orders first_orders=latest_order_versions}} o
LEFT JOIN latest_order_changes USING (order_id)
