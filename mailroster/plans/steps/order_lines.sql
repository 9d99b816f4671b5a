SELECT customers_id, date_purchased, l.* FROM shop_orders_products l JOIN shop_orders USING (orders_id)
