SELECT product_id, sum(units)::BIGINT AS total_units, count(*) AS supplier_count,
       first(supplier_id ORDER BY units DESC, supplier_id) AS top_supplier_id,
       max(share) AS top_share, sum(share * share) AS concentration,
       sum(share * risk_score / 100) / sum(share) FILTER (risk_score IS NOT NULL) AS weighted_risk
FROM (SELECT *, units / sum(units) OVER (PARTITION BY product_id) AS share FROM supply_links)
LEFT JOIN clean_suppliers USING (supplier_id)
GROUP BY product_id
