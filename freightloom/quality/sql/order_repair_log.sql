WITH pairs AS (
    SELECT load_seq,
           unnest(['order_status', 'shipping_mode', 'carrier_name', 'customs_clearance_status',
                   'order_date', 'promised_delivery_date', 'actual_delivery_date',
                   'quantity_damaged', 'shipping_cost']) AS column_name,
           c.order_id,
           unnest([r.order_status, r.shipping_mode, r.carrier_name, r.customs_clearance_status,
                   r.order_date, r.promised_delivery_date, r.actual_delivery_date, NULL, NULL])
                       AS old_value,
           unnest([c.order_status, c.shipping_mode, c.carrier_name, c.customs_clearance_status,
                   c.order_date::VARCHAR, c.promised_delivery_date::VARCHAR,
                   c.actual_delivery_date::VARCHAR,
                   if(r.quantity_damaged IS DISTINCT FROM c.quantity_damaged, '0', NULL),
                   if(r.shipping_cost IS DISTINCT FROM c.shipping_cost, '0', NULL)]) AS new_value
    FROM clean_orders c JOIN raw_orders r USING (load_seq))
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
