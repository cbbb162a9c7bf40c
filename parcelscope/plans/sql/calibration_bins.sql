-- uses: labelled_cases
WITH sorted AS (SELECT model, list(probability ORDER BY probability) AS p FROM labelled_cases GROUP BY model),
edges AS (
    SELECT model, p[place // 5 + 1] + (p[(place + 4) // 5 + 1] - p[place // 5 + 1]) * (place % 5) / 5 AS edge
    FROM (SELECT *, unnest([1, 2, 3, 4]) * (len(p) - 1) AS place FROM sorted)
),
grouped AS (
    SELECT *, (SELECT count(*) FROM edges e WHERE e.model = c.model AND e.edge < c.probability) AS edges_below
    FROM labelled_cases c
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY edges_below)::INT AS bin,
       round_even(avg(probability) * 1e6, 0) / 1e6 AS mean_predicted_probability,
       round_even(avg(label::DOUBLE) * 1e6, 0) / 1e6 AS observed_rate
FROM grouped
GROUP BY model, edges_below
