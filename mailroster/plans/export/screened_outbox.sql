-- uses: collapse_receivers, changed_receivers, email_validation, latest_subscriptions
SELECT email, buyer_rows, subscriber_rows,
       CASE WHEN verdict <> 'valid' THEN verdict
            WHEN s.address IS NULL THEN 'never_subscribed'
            WHEN mail_status = 2 THEN 'unsubscribed'
            WHEN mail_status IS DISTINCT FROM 1 THEN 'unconfirmed' END AS held_for,
       held_for IS NULL AND (change <> 'same' OR c.active IS NULL AND EXISTS (
           FROM group_receivers g
           WHERE g.group_id = 'g1' AND g.email = c.email AND NOT g.active
             AND epoch(s.date_added) >= coalesce(g.deactivated, 0)
       )) AS queued
FROM collapse_receivers c
JOIN changed_receivers USING (email)
JOIN email_validation USING (email)
LEFT JOIN latest_subscriptions s ON s.address = lower(trim(email, ' '))
