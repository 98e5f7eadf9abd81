-- The orders whose line items do not add up to their total.
WITH totals AS (
    SELECT o.heroku_id, o.shop, o.id, o.total_price,
        count(i.id) AS item_count,
        sum(i.quantity * CAST(i.price AS DECIMAL(24, 2))) AS item_total,
        count(i.id) FILTER (i.quantity IS NULL OR i.price IS NULL) AS unpriced
    FROM buffer_orders o
    LEFT JOIN buffer_lineitems i ON i.shop = o.shop AND i.order_id = o.id
    GROUP BY ALL
)
SELECT * EXCLUDE (unpriced),
    CASE
        WHEN item_count = 0 THEN 'no_items'
        WHEN total_price IS NULL OR unpriced > 0 THEN 'unpriced'
        WHEN item_total < total_price THEN 'short'
        WHEN item_total > total_price THEN 'over'
    END AS problem
FROM totals
WHERE problem IS NOT NULL
