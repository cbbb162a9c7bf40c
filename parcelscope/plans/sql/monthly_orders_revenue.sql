-- uses: order_mart
SELECT purchase_month, count(*) AS orders, round(sum(total_gmv), 2) AS revenue,
       round_even(avg(review_score) * 1e4, 0) / 1e4 AS avg_review,
       round_even(avg(late_flag::DOUBLE) * 1e4, 0) / 1e4 AS delay_rate,
       round_even(avg(delivery_days) * 1e4, 0) / 1e4 AS avg_delivery_days
FROM order_mart
WHERE delivered_flag AND purchase_month IS NOT NULL
GROUP BY purchase_month
ORDER BY purchase_month
