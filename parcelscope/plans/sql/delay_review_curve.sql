-- uses: reviewed_orders
SELECT *, sum(low_reviews) OVER (ORDER BY delay_day DESC) / nullif(sum(low_reviews) OVER (), 0)
              AS low_review_share_from_here
FROM (
    SELECT ceil(delay_days)::INT AS delay_day, count(*) AS orders, count(*) FILTER (low_review_flag) AS low_reviews,
           low_reviews / orders AS low_review_rate, avg(review_score) AS avg_review
    FROM reviewed_orders
    WHERE delay_days IS NOT NULL
    GROUP BY delay_day
)
