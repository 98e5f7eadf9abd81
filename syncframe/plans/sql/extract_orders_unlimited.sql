-- Every order and line item that a poll without a budget delivers.
WITH pending AS (
    SELECT * FROM buffer_orders
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
)
SELECT o.heroku_id, o.shop, o.id, o.sync_status,
    CAST(count(i.id) OVER (PARTITION BY o.heroku_id ORDER BY i.id) AS INTEGER) AS item_pos,
    i.id AS item_id, i.sku, i.quantity, i.price
FROM buffer_orders o
SEMI JOIN pending p ON p.id = o.id
LEFT JOIN buffer_lineitems i ON i.shop = o.shop AND i.order_id = o.id
