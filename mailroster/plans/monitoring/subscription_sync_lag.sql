-- uses: receiver_calls
SELECT customers_email_address AS email, date_added, min(sent_at) AS synced_at,
       (epoch_us(synced_at) - epoch_us(date_added)) // 1000000 AS lag_seconds
FROM shop_newsletter_recipients
LEFT JOIN receiver_calls c
  ON c.email = customers_email_address AND sent_at >= date_added AND group_id = 'g1' AND is_success
WHERE mail_status = 1 AND customers_email_address IS NOT NULL AND date_added >= (SELECT min(sent_at) FROM service_calls)
GROUP BY customers_email_address, date_added
