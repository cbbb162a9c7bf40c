WITH bills AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM order_items GROUP BY ALL
),
receipts AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS received FROM order_payments GROUP BY ALL)
SELECT order_id, o.order_id IS NOT NULL AS known_order, order_status, due::DOUBLE AS billed, received::DOUBLE AS paid,
       (coalesce(received, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items' WHEN received IS NULL THEN 'no_payments'
            WHEN received > due THEN 'overpaid' WHEN received < due THEN 'underpaid' END AS finding
FROM market_orders o
FULL JOIN bills USING (order_id)
FULL JOIN receipts USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
