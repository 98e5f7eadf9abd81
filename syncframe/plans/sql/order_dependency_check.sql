-- Whether each pending order's customer and products have reached the CRM.
WITH pending AS (
    SELECT * FROM buffer_orders
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
), customers AS (
    SELECT shop, email, count(last_synced_date) AS arrivals FROM buffer_customers GROUP BY ALL
), products AS (
    SELECT shop, sku, count(last_synced_date) AS arrivals FROM buffer_products GROUP BY ALL
), checked AS (
    SELECT o.heroku_id,
        CASE
            WHEN o.email IS NULL THEN 'no_email'
            WHEN c.arrivals > 0 THEN 'arrived'
            WHEN c.arrivals = 0 THEN 'waiting'
            ELSE 'unknown'
        END AS customer_state,
        count(i.id) AS item_count,
        count(i.id) FILTER (p.arrivals IS NULL) AS unknown_items,
        count(i.id) FILTER (p.arrivals = 0) AS waiting_items
    FROM pending o
    LEFT JOIN customers c ON c.shop = o.shop AND c.email = o.email
    LEFT JOIN buffer_lineitems i ON i.shop = o.shop AND i.order_id = o.id
    LEFT JOIN products p ON p.shop = i.shop AND p.sku = i.sku
    GROUP BY ALL
)
SELECT *, customer_state = 'arrived' AND unknown_items = 0 AND waiting_items = 0 AS ready
FROM checked
