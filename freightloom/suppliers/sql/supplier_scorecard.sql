SELECT s.supplier_id, s.supplier_name, s.supplier_country, s.supplier_tier, s.risk_category,
       ifnull(m.fact_rows, 0) AS fact_rows, total_quantity_ordered, total_units_damaged,
       ifnull(m.logistics_defect_rate, 0) AS logistics_defect_rate,
       ifnull(m.on_time_delivery_rate, 0) AS on_time_delivery_rate,
       ifnull(m.perfect_order_rate, 0) AS perfect_order_rate
FROM dim_suppliers s LEFT JOIN fact_measures m USING (supplier_sk)
