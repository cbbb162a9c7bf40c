-- uses: numeric_feature_ranks, timed_orders
WITH buckets AS (
    SELECT purchase_month, feature, bucket
    FROM (
        SELECT order_id, feature, (5 * smaller // n)::VARCHAR AS bucket
        FROM numeric_feature_ranks WHERE feature <> 'label'
        UNION ALL
        SELECT order_id, feature, bucket
        FROM model_frame UNPIVOT (bucket FOR feature IN (customer_state, seller_state, same_state, primary_category))
    )
    JOIN timed_orders USING (order_id)
),
months AS (SELECT purchase_month, feature, count(*) AS orders FROM buckets GROUP BY ALL),
overall AS (
    SELECT feature, bucket, count(*) / (SELECT count(*) FROM model_frame) AS share FROM buckets GROUP BY feature, bucket
),
cells AS (SELECT *, count(*) AS n FROM buckets GROUP BY ALL)
SELECT purchase_month, feature, orders, sum(abs(coalesce(n, 0) / orders - share)) / 2 AS drift
FROM months
JOIN overall USING (feature)
LEFT JOIN cells USING (purchase_month, feature, bucket)
GROUP BY ALL
