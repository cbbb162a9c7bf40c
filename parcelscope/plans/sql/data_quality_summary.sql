-- uses: order_mart
SELECT count(*) AS orders,
       (SELECT count(*) FROM order_items) AS items,
       (SELECT count(*) FROM order_payments) AS payments,
       (SELECT count(*) FROM order_reviews) AS reviews,
       (SELECT count(*) FROM market_products) AS products,
       (SELECT count(*) FROM market_customers) AS customers,
       (SELECT count(*) FROM market_sellers) AS sellers,
       round_even(avg((review_score IS NULL)::DOUBLE) * 1e4, 0) / 1e4 AS missing_review_share,
       round_even(avg((NOT delivered_flag)::DOUBLE) * 1e4, 0) / 1e4 AS undelivered_share,
       round_even(avg(if(seller_state = 'unknown', 1e0, 0e0)) * 1e4, 0) / 1e4 AS missing_seller_state_share,
       round_even(avg(if(primary_category = 'unknown', 1e0, 0e0)) * 1e4, 0) / 1e4 AS missing_category_share
FROM order_mart
