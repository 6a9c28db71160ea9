WITH cells AS (SELECT * FROM business_keys JOIN raw_cells USING (table_name, load_seq)),
whole_rows AS (
    SELECT table_name, kept_load_seq, business_id, snapshot_date, load_seq,
           list(value ORDER BY column_name) AS content
    FROM cells GROUP BY ALL),
repeats AS (
    SELECT table_name, kept_load_seq, business_id, snapshot_date,
           count(*) AS copies, count(DISTINCT content) AS variants
    FROM whole_rows GROUP BY ALL HAVING count(*) > 1),
differences AS (
    SELECT table_name, kept_load_seq, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT table_name, kept_load_seq, column_name FROM cells GROUP BY ALL
          HAVING count(DISTINCT [value]) > 1)
    GROUP BY ALL)
SELECT repeats.*, ifnull(names, '') AS differing_columns
FROM repeats LEFT JOIN differences USING (table_name, kept_load_seq)
