-- Each pending row's place in its buffer's queue, its shop's queue and delivery order.
WITH buffers AS (
    SELECT 'customer' AS entity, * FROM buffer_customers
    UNION ALL BY NAME SELECT 'products' AS entity, * FROM buffer_products
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM buffer_orders
), pending AS (
    SELECT * FROM buffers
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
)
SELECT entity, heroku_id, shop, sync_status,
    row_number() OVER (
        PARTITION BY entity
        ORDER BY sync_status NULLS LAST, last_modified_date NULLS LAST, heroku_id
    ) AS queue_pos,
    row_number() OVER (
        PARTITION BY entity, shop
        ORDER BY sync_status NULLS LAST, last_modified_date NULLS LAST, heroku_id
    ) AS shop_pos,
    row_number() OVER (
        PARTITION BY entity ORDER BY last_modified_date NULLS LAST, heroku_id
    ) AS delivery_pos
FROM pending
