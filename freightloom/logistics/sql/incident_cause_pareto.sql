WITH causes AS (
    SELECT shipping_mode,
           ifnull(nullif(lower(trim(root_cause_category, ' ')), ''), 'unknown') AS root_cause,
           count(*) AS incident_count, count(DISTINCT order_id) AS affected_orders,
           ifnull(sum(financial_loss_amount) FILTER (financial_loss_amount > 0), 0) AS total_loss
    FROM clean_incidents JOIN stage_orders USING (order_id)
    GROUP BY ALL)
SELECT *, row_number() OVER ranking AS loss_rank,
       (sum(total_loss) OVER ranking)::DOUBLE
           / nullif(sum(total_loss) OVER (PARTITION BY shipping_mode), 0) AS cumulative_share
FROM causes
WINDOW ranking AS (PARTITION BY shipping_mode ORDER BY total_loss DESC, root_cause)
