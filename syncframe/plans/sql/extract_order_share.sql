-- The orders that a poll delivers if its budget is the number of orders in the table.
WITH pending AS (
    SELECT * FROM buffer_orders
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
), weighed AS (
    SELECT o.*, 1 + (
        SELECT count(*) FROM buffer_lineitems i WHERE i.shop = o.shop AND i.order_id = o.id
    ) AS weight
    FROM pending o
), queue AS (
    SELECT *, row_number() OVER w AS queue_pos, CAST(sum(weight) OVER w AS BIGINT) AS running_weight
    FROM weighed
    WINDOW w AS (ORDER BY sync_status NULLS LAST, last_modified_date NULLS LAST, heroku_id)
), picks AS (
    SELECT * FROM queue WHERE running_weight <= (SELECT count(*) FROM buffer_orders)
)
SELECT row_number() OVER (ORDER BY last_modified_date NULLS LAST, heroku_id) AS delivery_pos,
    heroku_id, shop, id, shopify_id, sync_status,
    if(
        EXISTS (SELECT 1 FROM picks p WHERE p.shop = o.shop AND p.shopify_id = o.shopify_id),
        if(sync_status = 'retry', 'retry', 'syncing'),
        sync_status
    ) AS stored_status,
    heroku_id IN (SELECT heroku_id FROM picks) AS picked,
    (
        SELECT string_agg(i.id, ',' ORDER BY i.id) FROM buffer_lineitems i
        WHERE i.shop = o.shop AND i.order_id = o.id
    ) AS item_ids
FROM buffer_orders o SEMI JOIN picks USING (id)
