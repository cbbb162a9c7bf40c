-- uses: reviewed_orders
SELECT if(late_flag, 'late_delivery', 'on_time_or_early') AS segment, count(*) AS orders,
       avg(low_review_flag::INT) AS low_review_rate, avg(review_score) AS avg_review_score,
       avg(delivery_days) AS avg_delivery_days
FROM reviewed_orders
GROUP BY ALL
ORDER BY low_review_rate DESC, segment
