-- uses: reviewed_orders
SELECT *
FROM (
    SELECT order_id, delivery_days, delay_days, promised_days, items_count, sellers_count, item_revenue,
           freight_revenue, freight_revenue / nullif(item_revenue, 0) AS freight_ratio,
           payment_value, payment_installments, customer_state, seller_state,
           CASE same_state WHEN 1 THEN 'same_state' WHEN 0 THEN 'cross_state' ELSE 'unknown' END AS same_state,
           primary_category, low_review_flag::INT AS label
    FROM reviewed_orders
)
WHERE COLUMNS(*) IS NOT NULL
