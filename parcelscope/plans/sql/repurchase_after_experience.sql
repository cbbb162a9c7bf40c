-- uses: order_mart
WITH first_orders AS (
    SELECT * FROM order_mart
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1
),
observed AS (
    SELECT late_flag, if(review_score IS NULL, 'none', if(low_review_flag, 'low', 'other')) AS review_band,
           EXISTS (
               SELECT 1 FROM order_mart o
               WHERE o.customer_unique_id = f.customer_unique_id AND o.order_id <> f.order_id
                 AND o.order_purchase_timestamp > f.order_delivered_customer_date
                 AND o.order_purchase_timestamp <= f.order_delivered_customer_date + INTERVAL 180 DAY
           ) AS returned
    FROM first_orders f
    WHERE delivered_flag
      AND order_delivered_customer_date + INTERVAL 180 DAY <= (SELECT max(order_purchase_timestamp) FROM market_orders)
)
SELECT late_flag, review_band, count(*) AS people, count(*) FILTER (returned) AS returning_people,
       avg(returned::INT) AS repurchase_rate
FROM observed
GROUP BY ALL
