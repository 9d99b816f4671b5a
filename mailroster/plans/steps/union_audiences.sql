-- uses: buyer_export, subscriber_export
SELECT audience, customers_id, email, registered, activated, deactivated, active, source,
       nachname, vorname, m__nnlich_weiblich, geburtsdatum, ort, street, zip, country,
       city, firstname, lastname, geschlecht, company, item_count, first_order_id, last_order_id
FROM (
    SELECT 'buyer' AS audience, *, 1 AS item_count, order_id AS first_order_id, order_id AS last_order_id
    FROM buyer_export
    UNION ALL BY NAME
    SELECT 'subscriber' AS audience, * FROM subscriber_export
)
