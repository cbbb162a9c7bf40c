-- uses: order_lists
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       len(prices) AS items_count,
       len(list_distinct(products)) AS unique_products,
       len(list_distinct(sellers)) AS sellers_count,
       list_sum(prices)::DOUBLE AS revenue,
       list_sum(freights)::DOUBLE AS freight,
       list_sum(amounts)::DOUBLE AS payment_value,
       list_max(plans) AS payment_installments,
       list_avg(scores) AS review_score,
       len(scores) AS review_count
FROM order_lists
