-- uses: buyer_accounts
SELECT customers_id,
       (SELECT count(*) FROM shop_orders o WHERE o.customers_id = b.customers_id AND orders_status <> 8) AS order_count
FROM buyer_accounts b
