-- The rows that are due, and why, under a lease of six hours.
WITH buffers AS (
    SELECT 'customer' AS entity, * FROM buffer_customers
    UNION ALL BY NAME SELECT 'products' AS entity, * FROM buffer_products
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM buffer_orders
)
SELECT entity, heroku_id, shop, sync_status, last_modified_date,
    CASE
        WHEN coalesce(sync_status, 'not synced') = 'not synced' THEN 'new'
        WHEN sync_status = 'retry' THEN 'retry'
        WHEN sync_status = 'synced' AND last_modified_date > last_synced_date THEN 'changed'
        WHEN sync_status = 'syncing'
            AND last_modified_date <= TIMESTAMPTZ '2024-01-24 18:00:00+00' THEN 'lease_expired'
    END AS reason
FROM buffers
WHERE reason IS NOT NULL
