-- uses: timed_orders
SELECT order_delivered_customer_date::DATE AS delivery_date, customer_state, count(*) AS deliveries,
       count(*) FILTER (late_flag) AS late_deliveries, avg(delivery_days) AS avg_delivery_days
FROM timed_orders
LEFT JOIN market_customers USING (customer_id)
WHERE delivered_flag AND order_delivered_customer_date IS NOT NULL
GROUP BY ALL
