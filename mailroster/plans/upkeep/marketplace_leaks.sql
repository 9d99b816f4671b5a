-- uses: exclude_marketplace_accounts
SELECT group_id, email, count(orders_id) AS order_count,
       last(a.customers_id ORDER BY date_purchased NULLS FIRST, orders_id)
           FILTER (a.customers_id IS NOT NULL) AS customers_id,
       last(a.customers_email_address ORDER BY date_purchased NULLS FIRST, orders_id)
           FILTER (a.customers_id IS NOT NULL) AS replacement_email
FROM group_receivers
LEFT JOIN shop_orders o ON lower(trim(o.customers_email_address, ' ')) = lower(trim(email, ' '))
LEFT JOIN exclude_marketplace_accounts a
  ON a.customers_id = o.customers_id AND trim(a.customers_email_address, ' ') <> ''
WHERE email ILIKE '%@marketplace.amazon.de%'
GROUP BY group_id, email
