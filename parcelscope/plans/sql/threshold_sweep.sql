-- uses: labelled_cases
SELECT model, threshold,
       round_even(hits / greatest(flagged, 1) * 1e6, 0) / 1e6 AS "precision",
       round_even(hits / greatest(positives, 1) * 1e6, 0) / 1e6 AS recall,
       round_even(2 * hits / greatest(flagged + positives, 1) * 1e6, 0) / 1e6 AS f1,
       flagged AS positive_predictions
FROM (
    SELECT model, threshold, sum(label) AS positives, count(*) FILTER (probability >= threshold) AS flagged,
           count(*) FILTER (probability >= threshold AND label = 1) AS hits
    FROM (SELECT *, unnest([0.2, 0.3, 0.4, 0.5, 0.6])::DOUBLE AS threshold FROM labelled_cases)
    GROUP BY ALL
)
