SELECT model, score_date, row_number() OVER (daily ORDER BY probability DESC, order_id)::INT AS queue_rank,
       order_id, probability
FROM (
    SELECT model, scored_at::DATE AS score_date, order_id, max(probability) AS probability
    FROM risk_scores s
    WHERE scored_at IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
      AND NOT EXISTS (
          SELECT 1 FROM order_reviews r WHERE r.order_id = s.order_id AND r.review_answer_timestamp <= s.scored_at
      )
    GROUP BY ALL
)
WINDOW daily AS (PARTITION BY model, score_date)
QUALIFY queue_rank <= ceil(count(*) OVER daily / 5)
