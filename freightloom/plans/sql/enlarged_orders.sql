-- Cleaned and newly exported orders as one raw table. Its load_seq ranks exported rows last.
SELECT * REPLACE ([0, load_seq] AS load_seq, order_date::VARCHAR AS order_date,
                  promised_delivery_date::VARCHAR AS promised_delivery_date,
                  actual_delivery_date::VARCHAR AS actual_delivery_date)
FROM clean_orders
UNION ALL BY NAME
SELECT * REPLACE ([1, load_seq] AS load_seq) FROM exported_orders
