SELECT count(*) AS fact_row_count,
       count(*) - count(price_tier) AS orphan_product_keys,
       count(*) - count(supplier_tier) AS orphan_supplier_keys,
       count(*) - count(calendar_year) AS orphan_date_keys,
       orphan_product_keys + orphan_supplier_keys + orphan_date_keys = 0 AS passed
FROM wide_fact
