SELECT 'order_without_lines' AS rule, count(*) AS checked,
       count(*) FILTER (NOT EXISTS (FROM shop_orders_products l WHERE l.orders_id = o.orders_id)) AS violations
FROM shop_orders o
UNION ALL
SELECT 'order_without_account', count(*),
       count(*) FILTER (customers_id <> 0 AND customers_id NOT IN (SELECT customers_id FROM shop_customers))
FROM shop_orders
UNION ALL
SELECT 'line_without_order', count(*), count(*) FILTER (NOT EXISTS (FROM shop_orders o WHERE o.orders_id = l.orders_id))
FROM shop_orders_products l
UNION ALL
SELECT 'line_without_product', count(*), count(*) FILTER (coalesce(trim(products_name, ' '), '') = '')
FROM shop_orders_products
UNION ALL
SELECT 'line_repeated', count(*), count(*) - count(DISTINCT l)
FROM shop_orders_products l
UNION ALL
SELECT 'bad_default_address', count(*), count(*) FILTER (NOT EXISTS (
           FROM shop_address_book b
           WHERE b.customers_id = c.customers_id AND b.address_book_id = c.customers_default_address_id
       ))
FROM shop_customers c
UNION ALL
SELECT 'unknown_country', count(*),
       count(*) FILTER (NOT EXISTS (FROM shop_countries WHERE countries_id = entry_country_id))
FROM shop_address_book
UNION ALL
SELECT 'subscription_without_account', count(*),
       count(*) FILTER (customers_id <> 0 AND customers_id NOT IN (SELECT customers_id FROM shop_customers))
FROM shop_newsletter_recipients
UNION ALL
SELECT 'subscription_repeated', count(*), count(*) - count(DISTINCT s)
FROM shop_newsletter_recipients s
