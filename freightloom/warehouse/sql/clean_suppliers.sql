WITH kept AS (
    SELECT * FROM raw_suppliers
    QUALIFY load_seq = min(load_seq) OVER (PARTITION BY supplier_id))
SELECT * REPLACE (
    trim(supplier_name, ' ') AS supplier_name,
    lower(trim(supplier_category, ' ')) AS supplier_category,
    upper(trim(supplier_country, ' ')) AS supplier_country,
    CASE WHEN supplier_city IS NOT NULL THEN ifnull(array_to_string(
        [upper(word[1]) || lower(word[2:])
         FOR word IN regexp_extract_all(trim(supplier_city, ' '), '[\pL\pN]+|[^\pL\pN]+')],
        ''), '') END AS supplier_city,
    lower(trim(contract_status, ' ')) AS contract_status,
    ifnull(upper(trim(payment_terms, ' ')), 'NET 30') AS payment_terms,
    if(supplier_rating NOT BETWEEN 1 AND 5, 3, supplier_rating) AS supplier_rating,
    if(risk_score NOT BETWEEN 0 AND 100, 50, risk_score) AS risk_score,
    ifnull(on_time_delivery_rate, 0.85) AS on_time_delivery_rate,
    ifnull(minimum_order_quantity, 100) AS minimum_order_quantity,
    ifnull(lead_time_variance_days,
           round_even(median(lead_time_variance_days) OVER (), 0)::INT) AS lead_time_variance_days)
FROM kept
