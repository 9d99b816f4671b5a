SELECT address, count(DISTINCT orders_id) AS order_count, count(orders_id) AS item_count,
       coalesce(sum(products_price::DECIMAL(28, 4) * products_quantity), 0)::DECIMAL(38, 4) AS spend,
       first(orders_id ORDER BY date_purchased NULLS FIRST, orders_id) AS first_order_id,
       last(orders_id ORDER BY date_purchased NULLS FIRST, orders_id) AS last_order_id
FROM (
    SELECT DISTINCT lower(trim(customers_email_address, ' ')) AS address
    FROM shop_newsletter_recipients
    WHERE mail_status = 1 AND coalesce(customers_id, 0) = 0 AND address <> ''
)
LEFT JOIN (
    FROM shop_orders JOIN shop_orders_products USING (orders_id) WHERE coalesce(customers_id, 0) = 0
) ON address = lower(trim(customers_email_address, ' '))
GROUP BY address
