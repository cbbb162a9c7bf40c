-- uses: reviewed_orders
SELECT band, late_flag, count(*) AS orders, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
       avg(review_score) AS avg_review, avg(low_review_flag::INT) AS low_review_rate
FROM (
    SELECT *, freight_revenue / item_revenue AS ratio,
           (5 * (rank() OVER (ORDER BY ratio) - 1) // count(*) OVER () + 1)::INT AS band
    FROM reviewed_orders
    WHERE item_revenue > 0
)
GROUP BY ALL
