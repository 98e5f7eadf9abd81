-- Recent orders within a budget of the number of orders, with the customers and products they need.
WITH buffers AS (
    SELECT 'customer' AS entity, email AS business_key, * FROM buffer_customers
    UNION ALL BY NAME
    SELECT 'products' AS entity, sku AS business_key, * FROM buffer_products
    UNION ALL BY NAME
    SELECT 'orders' AS entity, CAST(shopify_id AS VARCHAR) AS business_key, * FROM buffer_orders
), pending AS (
    SELECT * FROM buffers
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
), weighed AS (
    SELECT o.*, 1 + (
        SELECT count(*) FROM buffer_lineitems i WHERE i.shop = o.shop AND i.order_id = o.id
    ) AS weight
    FROM pending o
    WHERE entity = 'orders' AND last_modified_date >= TIMESTAMPTZ '2024-01-23 03:00:00+00'
), picks AS (
    SELECT * FROM weighed
    QUALIFY sum(weight) OVER (ORDER BY sync_status NULLS LAST, last_modified_date, heroku_id)
        <= (SELECT count(*) FROM buffer_orders)
), delivered AS (
    SELECT * FROM buffer_orders SEMI JOIN picks USING (id)
), needed AS (
    SELECT 'customer' AS entity, shop, email AS business_key FROM delivered
    UNION ALL
    SELECT 'products', i.shop, i.sku
    FROM delivered o JOIN buffer_lineitems i ON i.shop = o.shop AND i.order_id = o.id
), claims AS (
    SELECT entity, shop, business_key, true AS claimed
    FROM pending SEMI JOIN needed USING (entity, shop, business_key)
    UNION
    SELECT entity, shop, business_key, true FROM picks
)
SELECT entity, heroku_id, shop, sync_status AS old_status,
    if(claimed, if(sync_status = 'retry', 'retry', 'syncing'), sync_status) AS stored_status
FROM buffers LEFT JOIN claims USING (entity, shop, business_key)
WHERE if(entity = 'orders', id IN (SELECT id FROM picks), claimed)
