-- uses: case_placements
SELECT model, roc_auc, greatest(roc_auc - margin, 0) AS ci_low, least(roc_auc + margin, 1) AS ci_high
FROM (
    SELECT model, max(area) FILTER (label = 1) AS roc_auc, 1.96 * sqrt(sum(spread / cases)) AS margin
    FROM (
        SELECT model, label, count(*) AS cases, avg(placement) AS area, var_samp(placement) AS spread
        FROM case_placements
        GROUP BY ALL
        HAVING cases >= 10
    )
    GROUP BY model
    HAVING count(*) = 2
)
