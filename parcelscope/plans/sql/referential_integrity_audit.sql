WITH links(child_table, key_column, parent_table) AS (
    VALUES ('order_items', 'order_id', 'market_orders'),
           ('order_items', 'product_id', 'market_products'),
           ('order_items', 'seller_id', 'market_sellers'),
           ('order_payments', 'order_id', 'market_orders'),
           ('order_reviews', 'order_id', 'market_orders'),
           ('market_orders', 'customer_id', 'market_customers'),
           ('market_products', 'product_category_name', 'category_translation')
),
children(child_table, key_column, child_key, whole_row) AS (
    SELECT 'order_items', 'order_id', order_id, to_json(t) FROM order_items t
    UNION ALL SELECT 'order_items', 'product_id', product_id, to_json(t) FROM order_items t
    UNION ALL SELECT 'order_items', 'seller_id', seller_id, to_json(t) FROM order_items t
    UNION ALL SELECT 'order_payments', 'order_id', order_id, to_json(t) FROM order_payments t
    UNION ALL SELECT 'order_reviews', 'order_id', order_id, to_json(t) FROM order_reviews t
    UNION ALL SELECT 'market_orders', 'customer_id', customer_id, to_json(t) FROM market_orders t
    UNION ALL
    SELECT 'market_products', 'product_category_name', product_category_name, to_json(t) FROM market_products t
),
parents(parent_table, parent_key) AS (
    SELECT 'market_orders', order_id FROM market_orders
    UNION ALL SELECT 'market_products', product_id FROM market_products
    UNION ALL SELECT 'market_sellers', seller_id FROM market_sellers
    UNION ALL SELECT 'market_customers', customer_id FROM market_customers
    UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
)
SELECT child_table, key_column, count(whole_row) AS child_rows, child_rows - count(child_key) AS null_keys,
       count(child_key) - count(parent_key) AS orphan_rows,
       count(DISTINCT child_key) - count(DISTINCT parent_key) AS orphan_keys,
       (SELECT count(*) FROM parents WHERE parent_table = l.parent_table) - count(DISTINCT parent_key)
           AS unused_parents,
       child_rows - count(DISTINCT whole_row) AS repeated_rows
FROM links l
LEFT JOIN children USING (child_table, key_column)
LEFT JOIN parents p ON p.parent_table = l.parent_table AND parent_key = child_key
GROUP BY child_table, key_column, l.parent_table
