SELECT group_id, email, count(*) AS removed_items, count(DISTINCT orders_id) AS foreign_orders,
       items - count(*) AS kept_items
FROM (SELECT group_id, email, len(orders) AS items, unnest(orders) AS item FROM group_receivers)
JOIN shop_orders ON orders_id = item.order_id
WHERE customers_id = 0 AND lower(trim(customers_email_address, ' ')) IS DISTINCT FROM lower(trim(email, ' '))
GROUP BY group_id, email, items
