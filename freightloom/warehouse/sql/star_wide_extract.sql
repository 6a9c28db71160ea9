SELECT order_id, date_sk, order_status, quantity_ordered, gross_expected_revenue,
       binary_is_on_time, disruption_financial_loss,
       product_category, brand_name, price_tier, margin_category,
       supplier_country, supplier_tier, risk_category,
       financial_period_code, is_weekend_flag
FROM wide_fact
