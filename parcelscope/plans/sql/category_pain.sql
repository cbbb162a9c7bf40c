-- uses: reviewed_orders
SELECT primary_category, count(*) AS orders,
       avg(low_review_flag::INT) AS low_review_rate, avg(late_flag::INT) AS delay_rate,
       avg(freight_revenue) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM reviewed_orders
GROUP BY ALL
HAVING orders >= 100
ORDER BY sum(low_review_flag::INT) DESC, primary_category NULLS LAST
LIMIT 20
