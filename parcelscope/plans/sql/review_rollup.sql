SELECT order_id, avg(review_score) AS review_score, count(review_id) AS review_count
FROM order_reviews
WHERE order_id IS NOT NULL
GROUP BY order_id
