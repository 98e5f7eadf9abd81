-- The customers that a poll for 500 rows claims and delivers.
WITH pending AS (
    SELECT * FROM buffer_customers
    WHERE sync_status IS NULL OR sync_status IN ('not synced', 'retry')
        OR (sync_status = 'synced' AND last_modified_date > last_synced_date)
        OR (sync_status = 'syncing' AND last_modified_date <= TIMESTAMPTZ '2024-01-25 00:00:00+00')
), picks AS (
    SELECT shop, email FROM pending
    QUALIFY row_number() OVER (
        ORDER BY sync_status NULLS LAST, last_modified_date NULLS LAST, heroku_id
    ) <= 500
)
SELECT row_number() OVER (ORDER BY last_modified_date NULLS LAST, heroku_id) AS delivery_pos,
    * REPLACE (if(sync_status = 'retry', 'retry', 'syncing') AS sync_status)
FROM buffer_customers SEMI JOIN picks USING (shop, email)
