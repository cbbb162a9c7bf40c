SELECT order_id, count(*) AS answers, avg(review_score) AS review_score,
       (avg(review_score) <= 2) IS TRUE AS low_review_flag, max(review_answer_timestamp) AS last_answered_at
FROM (SELECT DISTINCT * FROM order_reviews WHERE order_id IS NOT NULL)
GROUP BY order_id
