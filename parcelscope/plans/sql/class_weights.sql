-- uses: model_frame
WITH quotas AS (
    SELECT count(*) AS n, sum(label) AS p, (n + 4) // 5 AS k, (2 * k * p + n) // (2 * n) AS tested FROM model_frame
),
sizes AS (SELECT unnest([1, 0]) AS label, unnest([p - tested, n - p - (k - tested)])::BIGINT AS train_rows FROM quotas)
SELECT label, train_rows, sum(train_rows) OVER () / (train_rows * count(*) OVER ()) AS weight
FROM sizes
WHERE train_rows > 0
