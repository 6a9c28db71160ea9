WITH yearly AS (
    SELECT supplier_id, year(order_date) AS calendar_year, supplier_tier AS declared_tier,
           count(*) AS judged_orders,
           count(*) FILTER (actual_delivery_date <= promised_delivery_date) AS on_time,
           CASE WHEN on_time >= 0.96 * judged_orders THEN 'Elite Gold Vendor'
                WHEN on_time >= 0.88 * judged_orders THEN 'Standard Silver Vendor'
                ELSE 'Restricted Bronze Vendor' END AS earned_tier
    FROM stage_orders JOIN dim_suppliers USING (supplier_id)
    WHERE actual_delivery_date IS NOT NULL AND promised_delivery_date IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT y.* EXCLUDE (on_time), y.on_time / y.judged_orders AS observed_rate,
       earlier.earned_tier AS previous_tier,
       y.earned_tier <> y.declared_tier
           AND (y.declared_tier LIKE '%Gold%' OR y.earned_tier LIKE '%Bronze%') AS below_declared
FROM yearly y
LEFT JOIN yearly earlier
       ON earlier.supplier_id = y.supplier_id AND earlier.calendar_year = y.calendar_year - 1
