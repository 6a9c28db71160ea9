-- Every value of the five raw tables as text, with its table, row, column and type.
WITH cells AS (
    SELECT 'raw_products' AS table_name, load_seq, column_name, cell
    FROM (UNPIVOT (SELECT load_seq, [COLUMNS(* EXCLUDE load_seq)::VARCHAR,
                                     typeof(COLUMNS(* EXCLUDE load_seq))] FROM raw_products)
          ON COLUMNS(* EXCLUDE load_seq) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'raw_suppliers', load_seq, column_name, cell
    FROM (UNPIVOT (SELECT load_seq, [COLUMNS(* EXCLUDE load_seq)::VARCHAR,
                                     typeof(COLUMNS(* EXCLUDE load_seq))] FROM raw_suppliers)
          ON COLUMNS(* EXCLUDE load_seq) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'raw_orders', load_seq, column_name, cell
    FROM (UNPIVOT (SELECT load_seq, [COLUMNS(* EXCLUDE load_seq)::VARCHAR,
                                     typeof(COLUMNS(* EXCLUDE load_seq))] FROM raw_orders)
          ON COLUMNS(* EXCLUDE load_seq) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'raw_inventory', load_seq, column_name, cell
    FROM (UNPIVOT (SELECT load_seq, [COLUMNS(* EXCLUDE load_seq)::VARCHAR,
                                     typeof(COLUMNS(* EXCLUDE load_seq))] FROM raw_inventory)
          ON COLUMNS(* EXCLUDE load_seq) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'raw_incidents', load_seq, column_name, cell
    FROM (UNPIVOT (SELECT load_seq, [COLUMNS(* EXCLUDE load_seq)::VARCHAR,
                                     typeof(COLUMNS(* EXCLUDE load_seq))] FROM raw_incidents)
          ON COLUMNS(* EXCLUDE load_seq) INTO NAME column_name VALUE cell))
SELECT table_name, load_seq, column_name, cell[1] AS value, cell[2] AS value_type,
       CASE WHEN ends_with(column_name, '_date') THEN try_cast(regexp_extract(
           regexp_replace(cell[1], '^ *0000', '?'), '^ *(\d{4}-\d\d-\d\d)', 1) AS DATE) END AS day
FROM cells
