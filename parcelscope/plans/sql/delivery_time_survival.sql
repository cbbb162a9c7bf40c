-- uses: order_mart
WITH taken AS (
    SELECT purchase_month, customer_state,
           coalesce(order_delivered_customer_date <= TIMESTAMP '2023-01-01', false) AS arrived,
           CASE WHEN arrived THEN ceil(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)
                ELSE floor(epoch(TIMESTAMP '2023-01-01' - order_purchase_timestamp) / 86400) END::INTEGER AS days
    FROM order_mart
    WHERE order_purchase_timestamp <= TIMESTAMP '2023-01-01'
      AND (order_status = 'delivered' AND order_delivered_customer_date >= order_purchase_timestamp
           OR order_status IN ('created', 'approved', 'shipped') AND order_delivered_customer_date IS NULL)
),
steps AS (
    SELECT s.purchase_month, s.customer_state, s.days, count(*) AS at_risk,
           count(*) FILTER (t.arrived AND t.days = s.days) AS deliveries
    FROM (SELECT DISTINCT purchase_month, customer_state, days FROM taken WHERE arrived) s
    JOIN taken t
      ON t.purchase_month = s.purchase_month AND t.customer_state IS NOT DISTINCT FROM s.customer_state AND t.days >= s.days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - deliveries / at_risk) OVER (PARTITION BY purchase_month, customer_state ORDER BY days) AS delivered_share
FROM steps
