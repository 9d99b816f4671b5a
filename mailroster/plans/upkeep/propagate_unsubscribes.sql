-- uses: latest_subscriptions
SELECT group_id, email, active AS was_active, coalesce(floor(epoch(date_added))::BIGINT, 1700000000) AS deactivated
FROM group_receivers
JOIN latest_subscriptions ON address = lower(trim(email, ' '))
WHERE mail_status = 2 AND active IS DISTINCT FROM false
