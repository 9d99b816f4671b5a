-- uses: order_lines
SELECT customers_id, orders_id AS order_id, products_id AS product_id, products_name AS product,
       products_price AS price, 'EUR' AS currency, products_quantity AS amount, 'Demo' AS source
FROM order_lines
