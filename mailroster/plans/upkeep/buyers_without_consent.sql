-- uses: buyer_export, latest_subscriptions
SELECT customers_id, email,
       CASE WHEN address IS NULL THEN 'never' WHEN mail_status = 2 THEN 'unsubscribed' ELSE 'unconfirmed' END
           AS consent,
       date_added AS since, email IN (SELECT email FROM group_receivers WHERE group_id = 'g1') AS stored
FROM buyer_export
LEFT JOIN latest_subscriptions ON address = lower(trim(email, ' '))
WHERE active AND trim(email, ' ') <> '' AND mail_status IS DISTINCT FROM 1
