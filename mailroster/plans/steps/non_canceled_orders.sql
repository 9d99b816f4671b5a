SELECT * FROM shop_orders WHERE orders_status <> 8
