-- uses: reviewed_orders
SELECT if(sellers_count > 1, 'multi_seller', 'single_seller') AS seller_complexity, count(*) AS orders,
       avg(low_review_flag::INT) AS low_review_rate, avg(late_flag::INT) AS delay_rate,
       avg(delivery_days) AS avg_delivery_days
FROM reviewed_orders
GROUP BY ALL
