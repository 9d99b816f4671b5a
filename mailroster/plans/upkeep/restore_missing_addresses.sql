-- uses: subscriber_profiles
SELECT DISTINCT group_id, email, customers_id, entry_street_address AS street, entry_postcode AS zip, entry_city AS city
FROM group_receivers
JOIN subscriber_profiles ON customers_email_address = email
WHERE trim(email, ' ') <> ''
  AND coalesce(attributes.street, attributes.zip, attributes.city) IS NULL
  AND coalesce(entry_street_address, entry_postcode, entry_city) IS NOT NULL
  AND email IN (
      SELECT customers_email_address
      FROM shop_newsletter_recipients
      WHERE mail_status = 1 AND customers_id <> 0
      GROUP BY customers_email_address
      HAVING count(DISTINCT customers_id) = 1
  )
