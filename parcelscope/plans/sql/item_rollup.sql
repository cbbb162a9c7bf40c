-- uses: item_facts
SELECT order_id,
       count(order_item_id) AS items_count,
       count(DISTINCT product_id) AS products_count,
       count(DISTINCT seller_id) AS sellers_count,
       coalesce(sum(price), 0)::DOUBLE AS item_revenue,
       coalesce(sum(freight_value), 0)::DOUBLE AS freight_revenue,
       coalesce(first(category ORDER BY category_rows DESC, category), 'unknown') AS primary_category,
       coalesce(first(seller_state ORDER BY state_rows DESC, seller_state), 'unknown') AS seller_state
FROM (
    SELECT *, product_category_name_english AS category,
           count(category) OVER (PARTITION BY order_id, category) AS category_rows,
           count(seller_state) OVER (PARTITION BY order_id, seller_state) AS state_rows
    FROM item_facts
    WHERE order_id IS NOT NULL
)
GROUP BY order_id
