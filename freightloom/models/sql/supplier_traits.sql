SELECT supplier_id,
       avg(if(actual_delivery_date <= promised_delivery_date, 1, 0)) AS on_time_share,
       avg(if(quantity_damaged > 0, 1, 0)) AS damage_share,
       avg(if(customs_clearance_status IN ('delayed', 'pending_inspection'), 1, 0))
           AS customs_share,
       risk_score
FROM stage_orders JOIN clean_suppliers USING (supplier_id)
WHERE risk_score IS NOT NULL
GROUP BY supplier_id, risk_score
HAVING count(*) >= 10
