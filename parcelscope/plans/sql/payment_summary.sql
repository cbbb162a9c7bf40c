SELECT payment_type, count(order_id) AS transactions, coalesce(sum(payment_value), 0)::DOUBLE AS value,
       round_even(avg(payment_installments) * 1e4, 0) / 1e4 AS avg_installments
FROM order_payments
WHERE payment_type IS NOT NULL
GROUP BY payment_type
ORDER BY value DESC, payment_type
