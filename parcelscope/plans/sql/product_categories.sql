SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS product_category_name_english
FROM market_products p
LEFT JOIN category_translation t USING (product_category_name)
