-- uses: order_sellers
WITH RECURSIVE links AS (
    SELECT order_id, a.seller_id, b.seller_id AS partner
    FROM order_sellers a JOIN order_sellers b USING (order_id)
    WHERE a.seller_id <> b.seller_id
),
labels(seller_id, group_id) USING KEY (seller_id) AS (
    SELECT DISTINCT seller_id, seller_id FROM order_items WHERE seller_id IS NOT NULL
    UNION ALL
    SELECT l.partner, min(changed.group_id)
    FROM labels changed
    JOIN links l USING (seller_id)
    JOIN recurring.labels known ON known.seller_id = l.partner AND changed.group_id < known.group_id
    GROUP BY l.partner
)
SELECT seller_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       (SELECT count(DISTINCT order_id) FROM links WHERE links.seller_id = labels.seller_id) AS shared_orders
FROM labels
