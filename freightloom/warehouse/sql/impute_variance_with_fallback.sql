WITH medians AS (
    SELECT c.supplier_id, c.supplier_country, r.lead_time_variance_days AS reported_days,
           round_even(median(r.lead_time_variance_days) OVER (), 0)::INT AS of_all,
           round_even(median(r.lead_time_variance_days)
               OVER (PARTITION BY c.supplier_country), 0)::INT AS of_country
    FROM clean_suppliers c JOIN raw_suppliers r USING (load_seq))
SELECT supplier_id, supplier_country, reported_days,
       coalesce(reported_days, of_all, 0) AS overall_days,
       coalesce(reported_days, of_country, 0) AS country_days,
       CASE WHEN reported_days IS NOT NULL THEN 'reported'
            WHEN of_country IS NOT NULL THEN 'median' ELSE 'fallback' END AS country_source
FROM medians
