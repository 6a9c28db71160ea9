-- Every export line with its outcome and, if it is accepted, its values in f.
-- A kind's shape has a letter per field: text, int, decimal or boolean.
WITH shaped AS (
    SELECT *,
           CASE source_table WHEN 'products' THEN 'tttttddiiibtdtt'
                             WHEN 'suppliers' THEN 'tttttdttiidi'
                             WHEN 'orders' THEN 'ttttttiiitttdtt'
                             WHEN 'inventory_status' THEN 'ttiiiid'
                             WHEN 'delivery_incidents' THEN 'tttdtt' END AS shape,
           regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS well_quoted,
           [CASE WHEN x = '' THEN NULL WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS f
    FROM export_lines)
SELECT *,
       CASE WHEN line_no = 1 OR ifnull(line_text, '') = '' THEN 'skipped'
            WHEN well_quoted AND len(f) = length(shape) AND list_bool_and([
                f[n] IS NULL OR CASE shape[n]
                    WHEN 'i' THEN regexp_full_match(f[n], '[+-]?\d+')
                        AND try_cast(f[n] AS INT) IS NOT NULL
                    WHEN 'd' THEN regexp_full_match(f[n], '[+-]?(\d+\.?\d*|\.\d+)')
                                  AND try_cast(f[n] AS DECIMAL(18, 4)) IS NOT NULL
                    WHEN 'b' THEN lower(f[n]) IN ('true', 'false')
                    ELSE true END
                FOR n IN generate_series(1, len(f))]) THEN 'accepted'
            ELSE 'rejected' END AS outcome
FROM shaped
