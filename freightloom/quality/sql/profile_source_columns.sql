-- Lists the columns of tables that have rows.
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
       count(DISTINCT value) AS distinct_values,
       if(value_type = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_rows,
       if(value_type = 'VARCHAR', count(DISTINCT lower(trim(value, ' '))), NULL)
           AS distinct_standardized,
       if(value_type = 'VARCHAR', max(length(value)), NULL) AS max_length
FROM raw_cells
GROUP BY table_name, column_name, value_type
