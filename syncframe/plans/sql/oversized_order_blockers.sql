-- The pending orders that weigh more than 100, and what waits behind each.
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
), blockers AS (
    SELECT *, lead(queue_pos) OVER (ORDER BY queue_pos) AS next_pos FROM queue WHERE weight > 100
)
SELECT b.heroku_id, b.shop, b.id, b.weight, b.queue_pos,
    count(q.weight) AS orders_behind, CAST(coalesce(sum(q.weight), 0) AS BIGINT) AS weight_behind
FROM blockers b
LEFT JOIN queue q ON q.queue_pos > b.queue_pos AND coalesce(q.queue_pos < b.next_pos, true)
GROUP BY ALL
