-- uses: order_mart
SELECT * FROM order_mart WHERE delivered_flag AND review_score IS NOT NULL
