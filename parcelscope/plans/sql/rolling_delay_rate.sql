-- uses: stream_daily_delivery
SELECT d.customer_state, d.delivery_date, d.deliveries, d.late_deliveries,
       sum(w.deliveries)::BIGINT AS deliveries_28d, sum(w.late_deliveries) / sum(w.deliveries) AS delay_rate_28d
FROM stream_daily_delivery d
JOIN stream_daily_delivery w
  ON w.customer_state IS NOT DISTINCT FROM d.customer_state
 AND w.delivery_date BETWEEN d.delivery_date - 27 AND d.delivery_date
GROUP BY ALL
