WITH sums AS (
    SELECT product_category AS category, financial_period_code AS period,
           sum(quantity_ordered)::BIGINT AS units, sum(gross_expected_revenue) AS amount
    FROM wide_fact GROUP BY ALL),
grid AS (
    SELECT category AS product_category,
           unnest((SELECT list(DISTINCT financial_period_code) FROM dim_date))
               AS financial_period_code
    FROM (SELECT DISTINCT category FROM sums)),
filled AS (
    SELECT grid.*, ifnull(units, 0) AS quantity, ifnull(amount, 0) AS revenue
    FROM grid
    LEFT JOIN sums ON category IS NOT DISTINCT FROM product_category
        AND period = financial_period_code)
SELECT *,
       sum(revenue) OVER (PARTITION BY product_category, financial_period_code[:4]
                          ORDER BY financial_period_code) AS revenue_year_to_date,
       lag(revenue) OVER (PARTITION BY product_category, financial_period_code[6:]
                          ORDER BY financial_period_code) AS revenue_prior_year,
       revenue::DOUBLE / nullif(revenue_prior_year, 0) AS revenue_ratio
FROM filled
