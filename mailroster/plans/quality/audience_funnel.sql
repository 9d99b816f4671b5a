WITH outcomes AS (
    SELECT 'buyer' AS audience,
           CASE WHEN o.customers_id = 0 THEN 'guest'
                WHEN has_lines IS NOT true THEN 'no_lines'
                WHEN c.customers_id IS NULL THEN 'no_account'
                WHEN c.customers_email_address IS NULL THEN 'null_account_email'
                WHEN c.customers_email_address ILIKE '%@marketplace.amazon.de%' THEN 'marketplace_account'
                WHEN buys IS NOT true THEN 'inactive'
                ELSE 'active' END AS outcome
    FROM (
        SELECT customers_id, bool_or(orders_id IN (SELECT orders_id FROM shop_orders_products)) AS has_lines,
               bool_or(orders_status <> 8) AS buys
        FROM shop_orders
        WHERE customers_id IS NOT NULL
        GROUP BY customers_id
    ) o
    LEFT JOIN shop_customers c ON c.customers_id = o.customers_id
    UNION ALL
    SELECT 'subscriber',
           CASE WHEN mail_status IS DISTINCT FROM 1 THEN 'not_confirmed'
                WHEN coalesce(s.customers_id, 0) = 0 THEN 'guest'
                WHEN c.customers_id IS NULL THEN 'no_account'
                WHEN c.customers_email_address IS NULL THEN 'null_account_email'
                WHEN c.customers_email_address ILIKE '%@marketplace.amazon.de%' THEN 'marketplace_account'
                WHEN address_book_id IS NULL THEN 'no_default_address'
                WHEN countries_id IS NULL THEN 'unknown_country'
                ELSE 'full_profile' END
    FROM shop_newsletter_recipients s
    LEFT JOIN shop_customers c ON c.customers_id = s.customers_id
    LEFT JOIN shop_address_book b ON b.customers_id = c.customers_id AND address_book_id = customers_default_address_id
    LEFT JOIN shop_countries ON countries_id = entry_country_id
)
SELECT audience, outcome, count(*) AS cases, count(*) / sum(count(*)) OVER (PARTITION BY audience) AS share
FROM outcomes
GROUP BY audience, outcome
