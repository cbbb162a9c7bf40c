-- uses: labelled_cases
SELECT model, scored_month, count(*) AS cases, avg(probability) AS mean_probability, avg(label) AS observed_rate,
       avg((probability - label) ** 2) AS brier_score,
       (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
FROM (
    SELECT *, strftime(scored_at, '%Y-%m') AS scored_month, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mean_rank
    FROM labelled_cases
    WINDOW up_to AS (PARTITION BY model, date_trunc('month', scored_at) ORDER BY probability)
)
GROUP BY model, scored_month
