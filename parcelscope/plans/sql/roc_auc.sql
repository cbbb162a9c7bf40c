-- uses: case_placements
SELECT *, roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model) = 1 AS is_best
FROM (
    SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           round_even(avg(placement) FILTER (label = 1) * 1e4, 0) / 1e4 AS roc_auc
    FROM case_placements
    GROUP BY model
)
