-- uses: timed_orders
SELECT *
FROM timed_orders
LEFT JOIN market_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, list(product_id) AS products, list(seller_id) AS sellers,
           list(price) AS prices, list(freight_value) AS freights
    FROM order_items GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, list(payment_value) AS amounts, list(payment_installments) AS plans, list(payment_type) AS kinds
    FROM order_payments GROUP BY ALL
) USING (order_id)
LEFT JOIN (SELECT order_id, list(review_score) AS scores FROM order_reviews GROUP BY ALL) USING (order_id)
