-- uses: reviewed_orders
WITH exposures AS (
    SELECT *, unnest(['late', 'cross_state', 'multi_seller']) AS factor,
           unnest([late_flag, cross_state = 1, sellers_count > 1]) IS TRUE AS exposed
    FROM reviewed_orders
),
strata AS (
    SELECT factor, count(*) AS n,
           count_if(exposed AND low_review_flag) AS a, count_if(exposed AND NOT low_review_flag) AS b,
           count_if(NOT exposed AND low_review_flag) AS c, count_if(NOT exposed AND NOT low_review_flag) AS d
    FROM exposures
    GROUP BY factor, purchase_month, customer_state, primary_category
)
SELECT factor, coalesce(sum(a + b), 0)::BIGINT AS exposed_orders, coalesce(sum(c + d), 0)::BIGINT AS unexposed_orders,
       sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (VALUES ('late'), ('cross_state'), ('multi_seller')) factors(factor)
LEFT JOIN strata USING (factor)
GROUP BY factor
