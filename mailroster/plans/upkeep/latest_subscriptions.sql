-- The subscription that decides each address's consent.
SELECT lower(trim(customers_email_address, ' ')) AS address, date_added, mail_status
FROM shop_newsletter_recipients
WHERE address <> ''
QUALIFY row_number() OVER (PARTITION BY address ORDER BY date_added DESC NULLS LAST, mail_status DESC NULLS LAST) = 1
