SELECT * REPLACE (
    trim(product_name, ' ') AS product_name,
    lower(trim(product_category, ' ')) AS product_category,
    lower(trim(product_sub_category, ' ')) AS product_sub_category,
    upper(trim(brand_name, ' ')) AS brand_name,
    ifnull(lower(trim(storage_requirement, ' ')), 'ambient') AS storage_requirement,
    greatest(unit_cost, 0) AS unit_cost,
    greatest(unit_price, 0) AS unit_price,
    if(lead_time_days >= 0, lead_time_days, 7) AS lead_time_days,
    if(weight_kg > 0, weight_kg, 1) AS weight_kg)
FROM raw_products
QUALIFY load_seq = min(load_seq) OVER (PARTITION BY product_id)
