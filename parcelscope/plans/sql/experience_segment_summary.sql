-- uses: order_experience_mart
SELECT purchase_month, delivery_experience_segment, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY purchase_month) AS month_share,
       coalesce(sum(product_value), 0) AS product_value,
       avg(review_score) AS avg_review, avg((review_score <= 2)::INT) AS low_review_rate
FROM (SELECT *, strftime(purchase_date, '%Y-%m') AS purchase_month FROM order_experience_mart)
WHERE order_status = 'delivered' AND purchase_date IS NOT NULL
GROUP BY purchase_month, delivery_experience_segment
