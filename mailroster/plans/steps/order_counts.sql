SELECT customers_id, count(*) AS order_count FROM shop_orders WHERE orders_status <> 8 GROUP BY customers_id
