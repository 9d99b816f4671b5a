SELECT group_id, email, attributes.nachname AS vorname, attributes.vorname AS nachname,
       count(*) FILTER (customers_firstname = attributes.nachname AND customers_lastname = attributes.vorname)
           AS evidence_orders
FROM group_receivers
JOIN shop_orders ON customers_email_address = email
GROUP BY ALL
HAVING evidence_orders > 0
   AND count(*) FILTER (customers_firstname = attributes.vorname AND customers_lastname = attributes.nachname) = 0
