-- The line items that belong to no order, and why.
SELECT id, order_id, shop,
    CASE
        WHEN shop IS NULL OR order_id IS NULL THEN 'null_key'
        WHEN EXISTS (SELECT 1 FROM buffer_orders o WHERE o.id = i.order_id) THEN 'other_shop'
        ELSE 'no_order'
    END AS reason
FROM buffer_lineitems i
WHERE NOT EXISTS (SELECT 1 FROM buffer_orders o WHERE o.shop = i.shop AND o.id = i.order_id)
