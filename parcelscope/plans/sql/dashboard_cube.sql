-- uses: order_mart
SELECT grouping(purchase_month, customer_state, primary_category)::INT AS rolled_up,
       purchase_month, customer_state, primary_category,
       count(*) AS orders, count(DISTINCT customer_unique_id) AS customers, sum(total_gmv) AS revenue,
       avg(late_flag::INT) AS delay_rate, avg((review_score <= 2)::INT) AS low_review_rate,
       avg(delivery_days) AS avg_delivery_days
FROM order_mart
WHERE delivered_flag
GROUP BY CUBE (purchase_month, customer_state, primary_category)
HAVING count(*) > 0
