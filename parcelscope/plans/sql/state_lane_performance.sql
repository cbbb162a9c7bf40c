-- uses: order_mart
SELECT seller_state, customer_state, count(*) AS orders,
       avg(promised_days) AS avg_promised_days, avg(freight_revenue) AS avg_freight,
       median(delivery_days) AS median_delivery_days, quantile_cont(delivery_days, 0.9) AS p90_delivery_days,
       avg(late_flag::INT) AS delay_rate, avg((review_score <= 2)::INT) AS low_review_rate
FROM order_mart
WHERE delivered_flag AND delivery_days IS NOT NULL AND same_state IS NOT NULL
GROUP BY ALL
