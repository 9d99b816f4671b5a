-- Every use of an email in the shop, with its address.
SELECT customers_id, customers_email_address AS email, lower(trim(customers_email_address, ' ')) AS address
FROM (
    SELECT customers_id, customers_email_address FROM shop_customers
    UNION ALL SELECT customers_id, customers_email_address FROM shop_orders
    UNION ALL SELECT customers_id, customers_email_address FROM shop_newsletter_recipients
)
