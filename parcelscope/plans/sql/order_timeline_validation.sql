-- uses: timed_orders
SELECT order_id, rule, epoch(gap) / 86400 AS gap_days
FROM timed_orders, LATERAL (
    VALUES ('no_purchase', order_purchase_timestamp IS NULL, NULL),
           ('no_estimate', order_estimated_delivery_date IS NULL, NULL),
           ('delivered_without_time', delivered_flag AND order_delivered_customer_date IS NULL, NULL),
           ('time_without_delivered', NOT delivered_flag AND order_delivered_customer_date IS NOT NULL, NULL),
           ('approval_before_purchase', false, order_purchase_timestamp - order_approved_at),
           ('handover_before_approval', false, order_approved_at - order_delivered_carrier_date),
           ('delivery_before_handover', false, order_delivered_carrier_date - order_delivered_customer_date),
           ('delivery_before_purchase', false, order_purchase_timestamp - order_delivered_customer_date),
           ('estimate_before_purchase', false, order_purchase_timestamp - order_estimated_delivery_date)
) rules(rule, broken, gap)
WHERE broken OR epoch(gap) > 0
