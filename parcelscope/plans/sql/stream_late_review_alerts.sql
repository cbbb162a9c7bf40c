-- uses: timed_orders
SELECT DISTINCT order_id, review_answer_timestamp, review_score, delay_days,
       review_answer_timestamp < order_delivered_customer_date AS answered_before_delivery
FROM timed_orders
JOIN order_reviews USING (order_id)
WHERE late_flag AND review_score <= 2
  AND abs(epoch(review_answer_timestamp - order_delivered_customer_date)) <= 30 * 86400
