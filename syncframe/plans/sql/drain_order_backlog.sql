-- The successive batches that empty the order backlog.
WITH RECURSIVE pending AS (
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
), batches (batch_no, weight_before, weight_through) AS (
    SELECT CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL
    SELECT batch_no + 1, weight_through, max(running_weight)
    FROM batches JOIN queue ON running_weight > weight_through
    WHERE running_weight <= weight_through + (SELECT greatest(200, max(weight)) FROM queue)
    GROUP BY ALL
)
SELECT heroku_id, batch_no,
    row_number() OVER (PARTITION BY batch_no ORDER BY queue_pos) AS batch_pos,
    weight, weight_through - weight_before AS batch_weight
FROM queue JOIN batches ON running_weight > weight_before AND running_weight <= weight_through
