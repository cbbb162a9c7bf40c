-- uses: timed_orders
SELECT purchase_month, late_flag AS late, stage, count(*) AS orders,
       avg(epoch(span) / 86400) AS avg_days, median(epoch(span) / 86400) AS median_days
FROM (
    SELECT *, unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([order_approved_at - order_purchase_timestamp,
                   order_delivered_carrier_date - order_approved_at,
                   order_delivered_customer_date - order_delivered_carrier_date]) AS span
    FROM timed_orders
    WHERE delivered_flag
      AND order_approved_at BETWEEN order_purchase_timestamp AND order_delivered_carrier_date
      AND order_delivered_carrier_date <= order_delivered_customer_date
)
GROUP BY ALL
