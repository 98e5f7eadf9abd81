-- Every buffer row after the rows that no poll would pick have been confirmed or requeued.
WITH buffers AS (
    SELECT 'customer' AS entity, email AS business_key, * FROM buffer_customers
    UNION ALL BY NAME
    SELECT 'products' AS entity, sku AS business_key, * FROM buffer_products
    UNION ALL BY NAME
    SELECT 'orders' AS entity, CAST(shopify_id AS VARCHAR) AS business_key, * FROM buffer_orders
), confirmed AS (
    SELECT entity, heroku_id, max(delivered_modified_date) AS newest FROM delivery_acks GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN sync_status = 'failed' THEN 'failed'
        WHEN sync_status = 'syncing' AND last_modified_date IS NULL THEN 'undated_claim'
        WHEN sync_status = 'synced' AND last_synced_date IS NULL THEN 'never_arrived'
        WHEN sync_status NOT IN ('not synced', 'retry', 'syncing', 'synced') THEN 'unknown_status'
    END AS cause, CASE
        WHEN cause IS NULL THEN NULL
        WHEN newest >= last_modified_date THEN 'confirmed'
        WHEN shop IS NULL OR business_key IS NULL THEN 'held'
        ELSE 'requeued'
    END AS action
    FROM buffers LEFT JOIN confirmed USING (entity, heroku_id)
)
SELECT entity, heroku_id, cause, action,
    CASE action WHEN 'confirmed' THEN 'synced' WHEN 'requeued' THEN 'not synced' ELSE sync_status END
        AS sync_status,
    if(action = 'confirmed', newest, last_synced_date) AS last_synced_date
FROM judged
