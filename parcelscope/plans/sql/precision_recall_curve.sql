-- uses: labelled_cases
SELECT model, threshold, flagged, true_positive, true_positive / flagged AS "precision",
       true_positive / greatest(positives, 1) AS recall, 2 * true_positive / (flagged + positives) AS f1,
       row_number() OVER (PARTITION BY model ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM (
    SELECT DISTINCT model, probability AS threshold, count(*) OVER at_least AS flagged,
           (sum(label) OVER at_least)::BIGINT AS true_positive, sum(label) OVER (PARTITION BY model) AS positives
    FROM labelled_cases
    WINDOW at_least AS (PARTITION BY model ORDER BY probability DESC)
)
