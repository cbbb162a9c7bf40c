-- uses: labelled_cases
SELECT model,
       count(*) FILTER (label = 0 AND probability <= 0.5) AS true_negative,
       count(*) FILTER (label = 0 AND probability > 0.5) AS false_positive,
       count(*) FILTER (label = 1 AND probability <= 0.5) AS false_negative,
       count(*) FILTER (label = 1 AND probability > 0.5) AS true_positive
FROM labelled_cases
GROUP BY model
