-- uses: late_vs_on_time, route_friction, category_pain, seller_complexity
SELECT hypothesis, segment, orders, low_review_rate, delay_rate, avg_review_score, avg_delivery_days, avg_freight
FROM (
    SELECT 'late_vs_on_time' AS hypothesis, * FROM late_vs_on_time
    UNION ALL BY NAME
    SELECT 'route_friction' AS hypothesis, * RENAME (route_type AS segment) FROM route_friction
    UNION ALL BY NAME
    SELECT 'category_pain' AS hypothesis, * RENAME (primary_category AS segment) FROM category_pain
    UNION ALL BY NAME
    SELECT 'seller_complexity' AS hypothesis, * RENAME (seller_complexity AS segment) FROM seller_complexity
)
