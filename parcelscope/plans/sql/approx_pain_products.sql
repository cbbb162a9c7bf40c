-- uses: review_rollup
SELECT product_id, count(*) AS estimated_items, (sum(count(*)) OVER ())::BIGINT AS total_items
FROM order_items
JOIN review_rollup USING (order_id)
WHERE product_id IS NOT NULL AND review_score <= 2
GROUP BY product_id
QUALIFY estimated_items * 1000 >= total_items
