-- uses: timed_orders, item_rollup, payment_rollup, review_rollup
SELECT o.order_id, o.customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       c.* EXCLUDE (customer_id), i.* EXCLUDE (order_id), p.* EXCLUDE (order_id), r.* EXCLUDE (order_id),
       delivery_days, delay_days, promised_days, delivered_flag, late_flag,
       coalesce(review_score <= 2, false) AS low_review_flag,
       (customer_state = seller_state)::DOUBLE AS same_state,
       (customer_state <> seller_state)::DOUBLE AS cross_state,
       round(coalesce(item_revenue + freight_revenue, 0), 2) AS total_gmv,
       purchase_month
FROM timed_orders o
LEFT JOIN market_customers c ON c.customer_id = o.customer_id
LEFT JOIN item_rollup i ON i.order_id = o.order_id
LEFT JOIN payment_rollup p ON p.order_id = o.order_id
LEFT JOIN review_rollup r ON r.order_id = o.order_id
