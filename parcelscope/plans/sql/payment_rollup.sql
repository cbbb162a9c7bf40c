SELECT order_id,
       coalesce(sum(payment_value), 0)::DOUBLE AS payment_value,
       max(payment_installments) AS payment_installments,
       coalesce(first(payment_type ORDER BY type_rows DESC, payment_type), 'unknown') AS primary_payment_type
FROM (
    SELECT *, count(payment_type) OVER (PARTITION BY order_id, payment_type) AS type_rows
    FROM order_payments
    WHERE order_id IS NOT NULL
)
GROUP BY order_id
