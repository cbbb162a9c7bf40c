-- uses: order_mart
SELECT *, people / first(people) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
FROM (
    SELECT strftime(first_purchase, '%Y-%m') AS cohort_month,
           date_diff('month', first_purchase, order_purchase_timestamp)::INT AS months_since,
           count(DISTINCT customer_unique_id) AS people, count(*) AS orders, sum(total_gmv) AS revenue
    FROM (
        SELECT *, min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS first_purchase
        FROM order_mart
        WHERE delivered_flag AND customer_unique_id IS NOT NULL AND purchase_month IS NOT NULL
    )
    GROUP BY ALL
)
