-- uses: newest_updates
SELECT * FROM market_orders ANTI JOIN newest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (first_seen_at) FROM newest_updates
