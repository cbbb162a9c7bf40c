-- uses: order_sellers, timed_orders
WITH sales AS (SELECT * FROM order_sellers JOIN timed_orders USING (order_id)),
history AS (
    SELECT seller_id, order_id, order_delivered_customer_date AS known_at, late_flag, NULL AS review_score
    FROM sales WHERE delivered_flag
    UNION ALL
    SELECT seller_id, order_id, review_answer_timestamp, NULL, review_score
    FROM sales JOIN order_reviews USING (order_id)
)
SELECT s.order_id, s.seller_id, count(h.late_flag) AS prior_deliveries, count(*) FILTER (h.late_flag) AS prior_late,
       count(h.review_score) AS prior_reviews, avg(h.review_score) AS prior_avg_review
FROM sales s
LEFT JOIN history h
  ON h.seller_id = s.seller_id AND h.order_id <> s.order_id AND h.known_at < s.order_purchase_timestamp
WHERE s.order_purchase_timestamp IS NOT NULL
GROUP BY ALL
