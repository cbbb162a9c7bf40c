-- uses: order_mart
SELECT (SELECT count(*) FROM market_orders) AS orders,
       count(*) AS delivered_orders,
       (SELECT count(*) FROM order_items) AS items,
       (SELECT count(DISTINCT customer_unique_id) FROM market_customers) AS customers,
       (SELECT count(DISTINCT seller_id) FROM market_sellers) AS sellers,
       (SELECT count(DISTINCT product_id) FROM market_products) AS products,
       (SELECT count(DISTINCT customer_state) FROM market_customers) AS customer_states,
       (SELECT count(DISTINCT seller_state) FROM market_sellers) AS seller_states,
       (SELECT coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) FROM order_items)::DOUBLE AS total_gmv,
       (SELECT coalesce(sum(price), 0) FROM order_items)::DOUBLE AS item_revenue,
       (SELECT coalesce(sum(freight_value), 0) FROM order_items)::DOUBLE AS freight_revenue,
       round_even(avg(payment_value) * 1e4, 0) / 1e4 AS avg_order_value,
       round_even(avg(review_score) * 1e4, 0) / 1e4 AS avg_review,
       round_even(avg((review_score <= 2)::DOUBLE) * 100 * 1e4, 0) / 1e4 AS low_review_rate_pct,
       round_even(avg(late_flag::DOUBLE) * 100 * 1e4, 0) / 1e4 AS delay_rate_pct,
       round_even(avg(delivery_days) * 1e4, 0) / 1e4 AS avg_delivery_days,
       round_even(median(delivery_days) * 1e4, 0) / 1e4 AS median_delivery_days
FROM order_mart
WHERE delivered_flag
