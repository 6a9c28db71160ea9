WITH visible AS (
    SELECT * FROM fact_amounts
    WHERE supplier_country IN ('ARDENVIA', 'BELMORRA') AND calendar_year = 2025
      AND order_status = 'delivered'),
margins AS (
    SELECT grouping(product_category) = 1 AS overall, product_category,
           ifnull(1 - sum(cost)::DOUBLE / nullif(sum(gross_expected_revenue), 0), 0) AS margin
    FROM visible GROUP BY ROLLUP (product_category))
SELECT 'card' AS visual, 'supply_chain_risk_index' AS label, avg(risk_score) / 100 AS measure_value,
       CASE WHEN ifnull(measure_value, 0) < 0.25 THEN '⚪ EXCELLENT OPTIMAL STATE'
            WHEN measure_value < 0.5 THEN '🟢 STABLE'
            ELSE '🔴 HIGH ALERT' END AS safety_status
FROM dim_suppliers WHERE supplier_country IN ('ARDENVIA', 'BELMORRA')
UNION ALL SELECT 'card', 'total_quantity_ordered', sum(quantity_ordered)::DOUBLE, NULL FROM visible
UNION ALL SELECT 'card', 'on_time_delivery_rate', ifnull(avg(on_time), 0), NULL FROM visible
UNION ALL SELECT 'card', 'gross_margin_pct', margin, NULL FROM margins WHERE overall
UNION ALL SELECT 'bar', product_category, margin, NULL FROM margins WHERE NOT overall
UNION ALL SELECT 'trend', calendar_year || '-Q' || calendar_quarter,
                 sum(quantity_ordered)::DOUBLE, NULL
          FROM visible GROUP BY calendar_year, calendar_quarter
