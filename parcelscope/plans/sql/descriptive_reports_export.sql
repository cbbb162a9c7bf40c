-- uses: executive_summary, monthly_orders_revenue, payment_summary, route_summary, top_categories, data_quality_summary
WITH published(report, row_key, measures) AS (
    SELECT 'executive_summary', 'all', to_json(t) FROM executive_summary t
    UNION ALL SELECT 'monthly_orders_revenue', purchase_month, to_json(t) FROM monthly_orders_revenue t
    UNION ALL SELECT 'payment_summary', payment_type, to_json(t) FROM payment_summary t
    UNION ALL SELECT 'same_state_vs_cross_state_delivery', same_state::VARCHAR, to_json(t) FROM route_summary t
    UNION ALL SELECT 'top_categories_summary', product_category_name_english, to_json(t) FROM top_categories t
    UNION ALL SELECT 'data_quality_summary', 'all', to_json(t) FROM data_quality_summary t
)
SELECT report, row_key, measure, (measures ->> measure)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(measures)) AS measure FROM published)
WHERE measure NOT IN ('purchase_month', 'payment_type', 'same_state', 'product_category_name_english')
