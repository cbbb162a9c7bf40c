SELECT *,
       epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days,
       epoch(order_delivered_customer_date - order_estimated_delivery_date) / 86400 AS delay_days,
       epoch(order_estimated_delivery_date - order_purchase_timestamp) / 86400 AS promised_days,
       coalesce(order_status = 'delivered', false) AS delivered_flag,
       coalesce(delivered_flag AND delay_days > 0, false) AS late_flag,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month
FROM market_orders
