-- uses: reviewed_orders
SELECT if(cross_state = 1, 'cross_state', 'same_state') AS route_type, count(*) AS orders,
       avg(delivery_days) AS avg_delivery_days, avg(freight_revenue) AS avg_freight,
       avg(late_flag::INT) AS delay_rate, avg(low_review_flag::INT) AS low_review_rate
FROM reviewed_orders
GROUP BY ALL
