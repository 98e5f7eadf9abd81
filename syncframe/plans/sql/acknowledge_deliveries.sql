-- Each buffer row's sync state after all acknowledgements.
WITH buffers AS (
    SELECT 'customer' AS entity, * FROM buffer_customers
    UNION ALL BY NAME SELECT 'products' AS entity, * FROM buffer_products
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM buffer_orders
), acks AS (
    SELECT entity, heroku_id, true AS found, max(delivered_modified_date) AS confirmed
    FROM delivery_acks
    GROUP BY entity, heroku_id
)
SELECT entity, heroku_id,
    if(found, 'synced', sync_status) AS sync_status,
    if(found, confirmed, last_synced_date) AS last_synced_date,
    found IS NOT NULL AS acked,
    coalesce(last_modified_date > confirmed, false) AS pending_again
FROM buffers LEFT JOIN acks USING (entity, heroku_id)
