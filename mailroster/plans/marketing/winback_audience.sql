-- uses: non_canceled_orders, confirmed_subscribers
WITH dated AS (
    FROM non_canceled_orders WHERE customers_id <> 0 AND date_purchased IS NOT NULL
), favourites AS (
    SELECT customers_id, products_id AS favourite_product_id
    FROM dated
    JOIN shop_orders_products USING (orders_id)
    WHERE products_id IS NOT NULL
    GROUP BY customers_id, products_id
    QUALIFY row_number() OVER (PARTITION BY customers_id ORDER BY count(DISTINCT orders_id) DESC, products_id) = 1
)
SELECT DISTINCT customers_id, customers_email_address AS email, order_count, last_purchase, favourite_product_id
FROM confirmed_subscribers
JOIN (SELECT customers_id, count(*) AS order_count, max(date_purchased) AS last_purchase FROM dated GROUP BY ALL)
     USING (customers_id)
LEFT JOIN favourites USING (customers_id)
WHERE trim(customers_email_address, ' ') <> '' AND order_count >= 2 AND last_purchase < '2022-11-15'
