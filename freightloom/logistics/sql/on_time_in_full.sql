SELECT supplier_country, year(order_date) AS calendar_year, quarter(order_date) AS calendar_quarter,
       count(*) AS judged_orders,
       avg(on_time::INT) AS on_time_rate,
       avg((sound >= quantity_ordered)::INT) AS in_full_rate,
       avg((on_time AND sound >= quantity_ordered)::INT) AS on_time_in_full_rate,
       sum(greatest(least(sound, quantity_ordered), 0)) / sum(quantity_ordered) AS unit_fill_rate
FROM (SELECT *, actual_delivery_date <= promised_delivery_date AS on_time,
             quantity_received::BIGINT - if(quantity_damaged > 0, quantity_damaged, 0) AS sound
      FROM demand_orders LEFT JOIN dim_suppliers USING (supplier_id))
WHERE on_time IS NOT NULL AND sound IS NOT NULL
GROUP BY ALL
