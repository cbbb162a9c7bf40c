-- uses: order_lists
SELECT order_id, customer_id, customer_state, customer_city, order_status,
       order_purchase_timestamp::DATE AS purchase_date,
       order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_delivery_date,
       delivery_days, delay_days,
       if(delivered_date IS NULL, NULL, if(delay_days > 0, 1, 0)) AS delayed_flag,
       len(prices) AS items_count,
       len(list_distinct(products)) AS products_count,
       len(list_distinct(sellers)) AS sellers_count,
       list_sum(prices)::DOUBLE AS product_value,
       list_sum(freights)::DOUBLE AS freight_value,
       list_sum(amounts)::DOUBLE AS payment_value,
       len(amounts) AS payment_installments_count,
       list_max(plans) AS max_installments,
       list_string_agg(list_sort(list_distinct(kinds))) AS payment_types,
       list_avg(scores) AS review_score,
       if(scores IS NULL, NULL, if(review_score <= 2, 1, 0)) AS low_review_flag,
       if(delay_days > 0, 'late', if(delivery_days > 15, 'slow_on_time', 'fast_or_expected'))
           AS delivery_experience_segment
FROM order_lists
