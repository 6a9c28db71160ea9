WITH offers AS (
    SELECT 1 AS attempt, 'strict' AS candidate, count(*) AS fact_row_count,
           0 AS orphan_product_keys, 0 AS orphan_supplier_keys, 0 AS orphan_date_keys,
           true AS published
    FROM wide_fact WHERE price_tier IS NOT NULL AND supplier_tier IS NOT NULL
    UNION ALL
    SELECT 2, 'default', * FROM orphan_audit)
SELECT *,
       arg_max(candidate, attempt) FILTER (published) OVER (ORDER BY attempt) AS live_release,
       arg_max(fact_row_count, attempt) FILTER (published) OVER (ORDER BY attempt) AS live_fact_rows
FROM offers
