-- The cleaned contact on each account holder's order.
SELECT customers_id, orders_id, date_purchased, customers_email_address,
       lower(trim(coalesce(customers_email_address, ''), ' ')) AS email,
       lower(trim(coalesce(customers_street_address, ''), ' ')) AS street,
       lower(trim(coalesce(customers_postcode, ''), ' ')) AS zip,
       lower(trim(coalesce(customers_city, ''), ' ')) AS city
FROM shop_orders
WHERE customers_id <> 0
