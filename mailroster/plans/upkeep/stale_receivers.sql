-- uses: lookup_receivers, shop_contacts
SELECT email,
       CASE WHEN address IN (SELECT lower(trim(email, ' ')) FROM lookup_receivers) THEN 'respelled'
            WHEN address IN (SELECT lower(trim(customers_email_address, ' ')) FROM shop_newsletter_recipients)
            THEN 'not_confirmed'
            WHEN address IN (SELECT address FROM shop_contacts) THEN 'shop_contact'
            ELSE 'unknown' END AS reason,
       active, source
FROM (SELECT *, lower(trim(email, ' ')) AS address FROM group_receivers)
WHERE group_id = 'g1' AND email NOT IN (SELECT email FROM lookup_receivers)
