-- uses: order_mart
SELECT same_state, count(order_item_id) AS items,
       round_even(avg(delivery_days) * 1e4, 0) / 1e4 AS avg_delivery_days,
       round_even(avg(late_flag::DOUBLE) * 1e4, 0) / 1e4 AS delay_rate,
       round_even(avg(freight_value) * 1e4, 0) / 1e4 AS avg_freight,
       coalesce(sum(price), 0)::DOUBLE AS revenue,
       round_even(avg(late_flag::DOUBLE) * 100 * 1e4, 0) / 1e4 AS delay_rate_pct
FROM order_items
JOIN order_mart USING (order_id)
WHERE delivered_flag AND same_state IS NOT NULL
GROUP BY same_state
ORDER BY same_state
