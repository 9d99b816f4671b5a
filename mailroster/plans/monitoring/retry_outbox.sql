-- uses: retry_queue, collapse_receivers, latest_subscriptions
WITH pending AS (
    SELECT email, if(mail_status = 2, coalesce(floor(epoch(date_added))::BIGINT, 1700000000), NULL) AS left_at
    FROM retry_queue
    LEFT JOIN latest_subscriptions ON address = lower(trim(email, ' '))
    WHERE group_id = 'g1' AND retryable
)
SELECT * EXCLUDE (left_at, buyer_rows, subscriber_rows) REPLACE (
           if(left_at IS NULL, activated, 0) AS activated,
           coalesce(left_at, deactivated) AS deactivated,
           if(left_at IS NULL, active, false) AS active,
           coalesce(item_count, 0) AS item_count
       )
FROM pending
LEFT JOIN collapse_receivers USING (email)
WHERE left_at IS NOT NULL OR buyer_rows IS NOT NULL
