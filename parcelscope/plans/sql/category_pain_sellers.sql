-- uses: item_facts, reviewed_orders
SELECT product_category_name_english,
       row_number() OVER (category ORDER BY low_reviews DESC, seller_id)::INT AS seller_rank,
       seller_id, orders, low_reviews, late_orders, low_reviews / sum(low_reviews) OVER category AS pain_share
FROM (
    SELECT product_category_name_english, seller_id, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (low_review_flag) AS low_reviews,
           count(DISTINCT order_id) FILTER (late_flag) AS late_orders
    FROM item_facts
    JOIN reviewed_orders USING (order_id)
    WHERE product_category_name_english IS NOT NULL AND seller_id IS NOT NULL
    GROUP BY ALL
)
WINDOW category AS (PARTITION BY product_category_name_english)
QUALIFY seller_rank <= 20 AND low_reviews > 0
