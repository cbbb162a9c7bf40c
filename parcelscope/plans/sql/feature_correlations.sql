-- uses: numeric_feature_ranks
WITH names AS (
    SELECT unnest(['delivery_days', 'delay_days', 'promised_days', 'items_count', 'sellers_count', 'item_revenue',
                   'freight_revenue', 'freight_ratio', 'payment_value', 'payment_installments', 'label']) AS feature
),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.equal < a.n AND b.equal < b.n AS both_vary,
           a.value AS value_a, b.value AS value_b, a.smaller + a.equal / 2 AS rank_a, b.smaller + b.equal / 2 AS rank_b
    FROM numeric_feature_ranks a
    JOIN numeric_feature_ranks b ON a.order_id = b.order_id AND a.feature < b.feature
)
SELECT feature_a, feature_b, count(both_vary) AS orders,
       corr(value_a, value_b) FILTER (both_vary) AS pearson, corr(rank_a, rank_b) FILTER (both_vary) AS spearman
FROM names a(feature_a)
JOIN names b(feature_b) ON feature_a < feature_b
LEFT JOIN paired USING (feature_a, feature_b)
GROUP BY ALL
