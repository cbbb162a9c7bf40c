-- uses: order_mart
SELECT seller_id, sum(units)::BIGINT AS items, coalesce(sum(sales), 0)::DOUBLE AS revenue,
       count(*) AS orders, count(*) FILTER (delivered_flag) AS delivered_orders,
       avg(late_flag::INT) FILTER (delivered_flag) AS delay_rate,
       median(delivery_days) FILTER (delivered_flag) AS median_delivery_days,
       avg((review_score <= 2)::INT) FILTER (delivered_flag) AS low_review_rate,
       count(*) FILTER (order_delivered_carrier_date > deadline) AS late_handovers
FROM (
    SELECT order_id, seller_id, count(*) AS units, sum(price) AS sales, max(shipping_limit_date) AS deadline
    FROM order_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
JOIN order_mart USING (order_id)
GROUP BY seller_id
