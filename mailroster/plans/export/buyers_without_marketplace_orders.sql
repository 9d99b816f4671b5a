-- uses: exclude_marketplace_orders, exclude_marketplace_accounts
SELECT customers_id, customers_email_address AS email, orders_id AS order_id, products_id AS product_id,
       products_name AS product, products_price AS price, products_quantity AS amount,
       order_count, order_count > 0 AS active, filtered_orders
FROM exclude_marketplace_orders
JOIN shop_orders_products USING (orders_id)
JOIN (
    SELECT customers_id, count(*) FILTER (orders_status <> 8) AS order_count,
           count(*) FILTER (orders_id NOT IN (SELECT orders_id FROM exclude_marketplace_orders)) AS filtered_orders
    FROM shop_orders
    GROUP BY customers_id
) USING (customers_id)
WHERE customers_id IN (SELECT customers_id FROM exclude_marketplace_accounts)
QUALIFY row_number() OVER (
    PARTITION BY customers_id
    ORDER BY date_purchased NULLS FIRST, orders_id, products_id NULLS FIRST, products_name NULLS FIRST,
             products_price NULLS FIRST, products_quantity NULLS FIRST
) = 1
