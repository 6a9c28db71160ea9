SELECT product_category, sum(quantity_ordered)::BIGINT AS total_qty
FROM wide_fact WHERE calendar_year = 2025 GROUP BY ALL
