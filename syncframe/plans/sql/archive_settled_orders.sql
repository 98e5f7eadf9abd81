-- Where each order and line item goes when orders settled before 2024 are archived.
WITH judged AS (
    SELECT *, coalesce(
        sync_status = 'synced' AND last_modified_date <= last_synced_date
            AND last_modified_date < TIMESTAMPTZ '2024-01-01 00:00:00+00',
        false
    ) AS settled
    FROM buffer_orders
), placed AS (
    SELECT *, settled
        AND NOT EXISTS (SELECT 1 FROM judged u WHERE NOT u.settled AND u.id = o.id)
        AND NOT EXISTS (
            SELECT 1 FROM judged u
            WHERE NOT u.settled AND u.shop = o.shop AND u.shopify_id = o.shopify_id
        ) AS archived
    FROM judged o
), owners AS (
    SELECT shop, id AS order_id, bool_or(archived) AS by_some, bool_and(archived) AS by_all
    FROM placed GROUP BY ALL
)
SELECT 'orders' AS entity, heroku_id AS row_id, shop, if(archived, 'archive', 'buffer') AS place
FROM placed
UNION ALL
SELECT 'lineitems', id, shop, CASE WHEN by_all THEN 'archive' WHEN by_some THEN 'both' ELSE 'buffer' END
FROM buffer_lineitems LEFT JOIN owners USING (shop, order_id)
