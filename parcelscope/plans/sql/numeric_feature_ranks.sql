-- uses: model_frame
SELECT order_id, feature, value,
       rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS smaller,
       count(*) OVER (PARTITION BY feature, value) AS equal,
       count(*) OVER (PARTITION BY feature) AS n
FROM (
    SELECT order_id,
           COLUMNS(* EXCLUDE (order_id, customer_state, seller_state, same_state, primary_category))::DOUBLE
    FROM model_frame
) UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (order_id))))
