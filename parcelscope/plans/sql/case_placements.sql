-- uses: labelled_cases
SELECT model, label, if(label = 1, below, 1 - below) AS placement
FROM (
    SELECT model, label,
           if(label = 1, sum(1 - label) OVER up_to - sum(1 - label) OVER tied / 2,
                         sum(label) OVER up_to - sum(label) OVER tied / 2)
               / nullif(if(label = 1, sum(1 - label) OVER whole, sum(label) OVER whole), 0) AS below
    FROM labelled_cases
    WINDOW whole AS (PARTITION BY model),
           up_to AS (PARTITION BY model ORDER BY probability),
           tied AS (PARTITION BY model, probability)
)
