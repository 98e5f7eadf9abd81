-- The orders that are picked if each shop's budget is its own number of orders.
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
    WINDOW w AS (
        PARTITION BY shop ORDER BY sync_status NULLS LAST, last_modified_date NULLS LAST, heroku_id
    )
)
SELECT heroku_id, shop, id, sync_status, weight, running_weight
FROM queue q
WHERE running_weight <= (SELECT count(*) FROM buffer_orders o WHERE o.shop = q.shop)
