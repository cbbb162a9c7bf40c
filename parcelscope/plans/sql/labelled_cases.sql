-- uses: review_rollup
SELECT model, scored_at, probability, (review_score <= 2)::INT AS label
FROM risk_scores
JOIN review_rollup USING (order_id)
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability) AND review_score IS NOT NULL
