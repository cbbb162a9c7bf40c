-- uses: newest_updates
SELECT order_id, update_id, updated_at, order_status, order_delivered_customer_date, order_estimated_delivery_date,
       (order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date) IS TRUE
           AS late_flag,
       first_seen_at
FROM newest_updates
