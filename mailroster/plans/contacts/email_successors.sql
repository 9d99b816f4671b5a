-- uses: order_contacts
WITH RECURSIVE steps AS (
    SELECT email AS address,
           lead(email) OVER (PARTITION BY customers_id ORDER BY date_purchased, orders_id) AS successor
    FROM order_contacts
    WHERE date_purchased IS NOT NULL AND email <> '' AND email NOT LIKE '%@marketplace.amazon.de%'
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY date_purchased DESC, orders_id DESC) = 1
        AND successor IS NOT NULL
), paths AS (
    SELECT address, successor, successor AS current_address, 1 AS hops FROM steps
    UNION ALL
    SELECT p.address, p.successor, s.successor, hops + 1 FROM paths p JOIN steps s ON s.address = p.current_address
)
SELECT * FROM paths WHERE current_address NOT IN (SELECT address FROM steps)
