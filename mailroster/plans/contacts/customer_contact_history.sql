-- uses: order_contacts
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customers_id ORDER BY date_purchased, orders_id) AS place,
           place - row_number() OVER (
               PARTITION BY customers_id, email, street, zip, city ORDER BY date_purchased, orders_id
           ) AS others_before
    FROM order_contacts
    WHERE date_purchased IS NOT NULL
)
SELECT customers_id, row_number() OVER runs AS version, email, street, zip, city,
       min(date_purchased) AS valid_from, lead(min(date_purchased)) OVER runs AS valid_to, count(*) AS order_count
FROM numbered
GROUP BY customers_id, email, street, zip, city, others_before
WINDOW runs AS (PARTITION BY customers_id ORDER BY min(place))
