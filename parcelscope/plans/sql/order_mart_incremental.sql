-- uses: orders_upsert, item_rollup, payment_rollup, review_rollup
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, order_status,
       customer_state, seller_state, primary_category,
       round(coalesce(item_revenue + freight_revenue, 0), 2) AS total_gmv, payment_value, review_score, review_count,
       epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days,
       epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay_days,
       coalesce(order_status = 'delivered', false) AS delivered_flag,
       coalesce(delivered_flag AND delay_days > 0, false) AS late_flag,
       coalesce(review_score <= 2, false) AS low_review_flag
FROM orders_upsert
LEFT JOIN market_customers USING (customer_id)
LEFT JOIN item_rollup USING (order_id)
LEFT JOIN payment_rollup USING (order_id)
LEFT JOIN review_rollup USING (order_id)
