-- uses: order_lists
SELECT (list_avg(scores) <= 2)::INT AS low_review, count(*) AS orders,
       avg(delivery_days) AS avg_delivery_days, avg(delay_days) AS avg_delay_days,
       avg(len(prices)) AS avg_items_count, avg(len(list_distinct(sellers))) AS avg_sellers_count,
       avg(list_sum(prices)) AS avg_revenue, avg(list_sum(freights)) AS avg_freight,
       avg(list_max(plans)) AS avg_installments
FROM order_lists
WHERE delivered_flag AND low_review IS NOT NULL
GROUP BY ALL
