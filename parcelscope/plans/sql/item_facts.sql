-- uses: product_categories
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       p.product_category_name_english, s.seller_state
FROM order_items i
LEFT JOIN product_categories p USING (product_id)
LEFT JOIN market_sellers s USING (seller_id)
