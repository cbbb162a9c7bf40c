-- uses: order_lists
SELECT customer_state, count(*) AS orders, avg(delivery_days) AS avg_delivery_days,
       avg(late_flag::INT) AS delay_rate, avg(list_sum(freights)) AS avg_freight
FROM order_lists
WHERE delivered_flag AND order_delivered_customer_date IS NOT NULL
GROUP BY ALL
ORDER BY orders DESC, customer_state NULLS FIRST
