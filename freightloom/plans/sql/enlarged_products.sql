-- Loaded and newly exported products as one raw table. Its load_seq ranks exported rows last.
SELECT * REPLACE ([0, load_seq] AS load_seq) FROM raw_products
UNION ALL BY NAME
SELECT * REPLACE ([1, load_seq] AS load_seq) FROM exported_products
