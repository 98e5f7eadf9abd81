-- Buffer rows whose keys are null, repeated, nearly repeated or shared with another shop.
WITH buffers AS (
    SELECT 'customer' AS entity, email AS business_key, * FROM buffer_customers
    UNION ALL BY NAME SELECT 'products' AS entity, sku AS business_key, * FROM buffer_products
    UNION ALL BY NAME
    SELECT 'orders' AS entity, CAST(shopify_id AS VARCHAR) AS business_key, * FROM buffer_orders
), counted AS (
    SELECT entity, heroku_id,
        count(*) OVER (PARTITION BY entity, shop, business_key) AS same,
        count(*) OVER (
            PARTITION BY entity, shop, translate(
                trim(business_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            )
        ) AS alike
    FROM buffers
    WHERE shop IS NOT NULL AND business_key IS NOT NULL
)
SELECT entity, heroku_id, 'null_key' AS problem, CAST(0 AS BIGINT) AS other_rows
FROM buffers WHERE shop IS NULL OR business_key IS NULL
UNION ALL SELECT entity, heroku_id, 'repeated_key', same - 1 FROM counted WHERE same > 1
UNION ALL SELECT entity, heroku_id, 'near_key', alike - same FROM counted WHERE alike > same
UNION ALL
SELECT 'orders', heroku_id, 'id_in_other_shop',
    count(*) OVER (PARTITION BY id) - count(*) OVER (PARTITION BY id, shop) AS elsewhere
FROM buffer_orders
WHERE id IS NOT NULL AND shop IS NOT NULL
QUALIFY elsewhere > 0
