-- The customers and products that a poll for recent edits claims and delivers.
WITH buffers AS (
    SELECT 'customer' AS entity, email AS business_key, * FROM buffer_customers
    UNION ALL BY NAME SELECT 'products' AS entity, sku AS business_key, * FROM buffer_products
), pending AS (
    SELECT * FROM buffers
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
), picks AS (
    SELECT * FROM pending WHERE last_modified_date >= TIMESTAMPTZ '2024-01-23 03:00:00+00'
)
SELECT entity,
    row_number() OVER (
        PARTITION BY entity ORDER BY last_modified_date NULLS LAST, heroku_id
    ) AS delivery_pos,
    heroku_id, shop, business_key, if(sync_status = 'retry', 'retry', 'syncing') AS sync_status,
    last_modified_date
FROM buffers SEMI JOIN picks USING (entity, shop, business_key)
