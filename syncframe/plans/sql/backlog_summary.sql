-- Row counts by state per shop, per entity and overall.
WITH buffers AS (
    SELECT 'customer' AS entity, * FROM buffer_customers
    UNION ALL BY NAME SELECT 'products' AS entity, * FROM buffer_products
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM buffer_orders
), marked AS (
    SELECT *, (
        sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
    ) AS is_pending
    FROM buffers
)
SELECT CASE grouping(entity, shop) WHEN 0 THEN 'shop' WHEN 1 THEN 'entity' ELSE 'all' END AS grain,
    entity, shop,
    count(*) AS total_rows,
    count(*) FILTER (is_pending) AS pending_rows,
    count(*) FILTER (sync_status = 'retry') AS retry_rows,
    count(*) FILTER (sync_status = 'failed') AS failed_rows,
    count(*) FILTER (
        sync_status NOT IN ('not synced', 'retry', 'synced', 'syncing', 'failed')
        OR (sync_status = 'syncing' AND last_modified_date IS NULL)
    ) AS stuck_rows,
    min(last_modified_date) FILTER (is_pending) AS oldest_pending
FROM marked
GROUP BY ROLLUP (entity, shop)
