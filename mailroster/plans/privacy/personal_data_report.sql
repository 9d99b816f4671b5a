-- uses: erased_addresses
WITH held AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, table_name, customers_id, nullif(lower(trim(email, ' ')), '') AS link,
           if(table_name = 'shop_orders_products', NULL, link) AS own
    FROM (
        SELECT 'shop_customers' AS table_name, customers_id, customers_email_address AS email FROM shop_customers
        UNION ALL SELECT 'shop_address_book', customers_id, NULL FROM shop_address_book
        UNION ALL SELECT 'shop_orders', customers_id, customers_email_address FROM shop_orders
        UNION ALL SELECT 'shop_orders_products', customers_id, customers_email_address
                  FROM shop_orders JOIN shop_orders_products USING (orders_id)
        UNION ALL SELECT 'shop_newsletter_recipients', customers_id, customers_email_address
                  FROM shop_newsletter_recipients
        UNION ALL SELECT 'shop_legacy_lines', customers_id, customers_email_address FROM shop_legacy_lines
        UNION ALL SELECT 'group_receivers', NULL, email FROM group_receivers
        UNION ALL SELECT 'service_calls', NULL, email FROM service_calls
    )
), belonging AS (
    SELECT address, held.* FROM held JOIN erased_addresses ON link = address
    UNION
    SELECT address, held.*
    FROM held
    JOIN shop_customers a ON a.customers_id = held.customers_id AND a.customers_id <> 0
    JOIN erased_addresses ON lower(trim(customers_email_address, ' ')) = address
)
SELECT address, table_name, count(*) AS row_count, count(DISTINCT own) FILTER (own <> address) AS other_addresses
FROM belonging
GROUP BY address, table_name
