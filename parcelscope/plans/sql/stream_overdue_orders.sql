-- uses: newest_updates
SELECT order_id, order_status, order_estimated_delivery_date,
       epoch(clock - order_estimated_delivery_date) / 86400 AS overdue_days,
       epoch(clock - updated_at) / 86400 AS silent_days
FROM (SELECT *, max(updated_at) OVER () AS clock FROM newest_updates)
WHERE order_status IN ('created', 'approved', 'shipped')
  AND order_delivered_customer_date IS NULL
  AND order_estimated_delivery_date < clock
