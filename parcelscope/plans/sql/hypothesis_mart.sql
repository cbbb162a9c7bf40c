-- uses: order_mart
SELECT order_id, delivered_flag::INT AS delivered, late_flag::INT AS late, low_review_flag::INT AS low_review,
       freight_revenue AS freight, cross_state, primary_category, sellers_count, review_score, delivery_days
FROM order_mart
