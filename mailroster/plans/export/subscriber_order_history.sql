SELECT customers_id,
       row_number() OVER (
           PARTITION BY customers_id
           ORDER BY date_purchased NULLS FIRST, orders_id, products_id NULLS FIRST, products_name NULLS FIRST,
                    products_price NULLS FIRST, products_quantity NULLS FIRST
       ) AS position,
       orders_id AS order_id, products_id AS product_id, products_name AS product, products_price AS price,
       'EUR' AS currency, products_quantity AS amount, 'Demo' AS source
FROM shop_orders
JOIN shop_orders_products USING (orders_id)
WHERE customers_id <> 0
  AND customers_id IN (SELECT customers_id FROM shop_newsletter_recipients WHERE mail_status = 1)
