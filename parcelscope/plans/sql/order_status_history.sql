WITH marked AS (
    SELECT *, row_number() OVER feed = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER feed AS starts
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW feed AS (PARTITION BY order_id ORDER BY updated_at, update_id)
),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY order_id ORDER BY updated_at, update_id))::INT AS period_no
    FROM marked
)
SELECT order_id, period_no, order_status, min(updated_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to,
       epoch(valid_to - valid_from) / 86400 AS days, count(*) AS updates
FROM numbered
GROUP BY order_id, period_no, order_status
