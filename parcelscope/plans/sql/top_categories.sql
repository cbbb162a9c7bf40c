-- uses: item_facts, reviewed_orders
SELECT product_category_name_english, count(DISTINCT order_id) AS orders, count(order_item_id) AS items,
       coalesce(sum(price), 0)::DOUBLE AS revenue,
       coalesce(sum(freight_value), 0)::DOUBLE AS freight,
       round_even(avg(review_score) * 1e4, 0) / 1e4 AS avg_review,
       round_even(avg(low_review_flag::DOUBLE) * 1e4, 0) / 1e4 AS low_review_rate,
       round_even(avg(late_flag::DOUBLE) * 1e4, 0) / 1e4 AS delay_rate
FROM item_facts
JOIN reviewed_orders USING (order_id)
WHERE product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
ORDER BY revenue DESC, product_category_name_english
LIMIT 20
