WITH kept AS (SELECT * FROM market_orders ORDER BY order_purchase_timestamp NULLS LAST, order_id LIMIT 2500),
kept_items AS (SELECT * FROM order_items SEMI JOIN kept USING (order_id)),
keys(table_name, key_value) AS (
    SELECT 'market_orders', order_id FROM kept
    UNION ALL SELECT 'order_items', order_id FROM kept_items
    UNION ALL SELECT 'order_payments', order_id FROM order_payments SEMI JOIN kept USING (order_id)
    UNION ALL SELECT 'order_reviews', order_id FROM order_reviews SEMI JOIN kept USING (order_id)
    UNION ALL SELECT 'market_customers', customer_id FROM market_customers SEMI JOIN kept USING (customer_id)
    UNION ALL SELECT 'market_products', product_id FROM market_products SEMI JOIN kept_items USING (product_id)
    UNION ALL SELECT 'market_sellers', seller_id FROM market_sellers SEMI JOIN kept_items USING (seller_id)
    UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
)
SELECT table_name, key_value, count(*) AS row_count FROM keys GROUP BY ALL
