-- uses: buyer_export, order_contacts
SELECT b.customers_id, b.email AS exported_email, n.orders_id AS latest_order_id,
       n.customers_email_address AS latest_email,
       n.email <> '' AND n.email <> o.email AND n.email NOT LIKE '%@marketplace.amazon.de%' AS email_outdated,
       n.street <> '' AND n.street <> o.street OR n.zip <> '' AND n.zip <> o.zip OR n.city <> '' AND n.city <> o.city
           AS postal_outdated
FROM buyer_export b
JOIN order_contacts o ON o.orders_id = b.order_id
JOIN (
    FROM order_contacts
    QUALIFY row_number() OVER (PARTITION BY customers_id ORDER BY date_purchased DESC NULLS LAST, orders_id DESC) = 1
) n ON n.customers_id = b.customers_id
WHERE email_outdated OR postal_outdated
