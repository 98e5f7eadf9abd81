-- The orders that a poll without a budget does not pick, claim and deliver alike.
WITH pending AS (
    SELECT * FROM buffer_orders
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
), treated AS (
    SELECT heroku_id, shop, id, shopify_id, sync_status,
        heroku_id IN (SELECT heroku_id FROM pending) AS picked,
        EXISTS (
            SELECT 1 FROM pending p WHERE p.shop = o.shop AND p.shopify_id = o.shopify_id
        ) AS claimed,
        EXISTS (SELECT 1 FROM pending p WHERE p.id = o.id) AS delivered
    FROM buffer_orders o
)
SELECT * FROM treated WHERE picked <> claimed OR picked <> delivered
