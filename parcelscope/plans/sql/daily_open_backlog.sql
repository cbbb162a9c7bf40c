-- uses: order_mart
WITH taken AS (
    SELECT * FROM order_mart
    WHERE order_purchase_timestamp IS NOT NULL
      AND (order_delivered_customer_date IS NOT NULL OR order_status IN ('created', 'approved', 'shipped'))
),
calendar AS (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE,
                                  INTERVAL 1 DAY))::DATE AS backlog_date
    FROM taken
)
SELECT backlog_date, count(order_id) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date < backlog_date + 1) AS overdue_orders,
       coalesce(sum(total_gmv::DECIMAL(18, 2)), 0)::DOUBLE AS open_gmv
FROM calendar
LEFT JOIN taken
  ON order_purchase_timestamp < backlog_date + 1
 AND coalesce(order_delivered_customer_date, 'infinity') >= backlog_date + 1
GROUP BY backlog_date
