WITH links AS (
    SELECT DISTINCT email, customers_id
    FROM group_receivers
    JOIN shop_newsletter_recipients ON email = customers_email_address
    WHERE group_id = 'g1' AND mail_status = 1 AND customers_id <> 0
), in_shop AS (
    SELECT email, orders_id AS order_id, products_id AS product_id, count(*) AS items
    FROM links
    JOIN shop_orders USING (customers_id)
    JOIN shop_orders_products USING (orders_id)
    GROUP BY ALL
), in_store AS (
    SELECT email, item.order_id, item.product_id, count(*) AS items
    FROM (SELECT email, unnest(orders) AS item FROM group_receivers WHERE group_id = 'g1')
    WHERE item IS NOT NULL AND email IN (SELECT email FROM links)
    GROUP BY ALL
)
SELECT coalesce(a.email, b.email) AS email, coalesce(a.order_id, b.order_id) AS order_id,
       coalesce(a.product_id, b.product_id) AS product_id,
       coalesce(a.items, 0) AS shop_count, coalesce(b.items, 0) AS stored_count
FROM in_shop a
FULL JOIN in_store b
  ON a.email = b.email AND a.order_id IS NOT DISTINCT FROM b.order_id AND a.product_id IS NOT DISTINCT FROM b.product_id
WHERE a.items IS DISTINCT FROM b.items
