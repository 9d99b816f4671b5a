-- The orders that are not cancelled, with what was spent on each.
SELECT o.*, coalesce(amount, 0)::DECIMAL(38, 4) AS amount
FROM shop_orders o
LEFT JOIN (
    SELECT orders_id, sum(products_price::DECIMAL(28, 4) * products_quantity) AS amount
    FROM shop_orders_products
    GROUP BY orders_id
) USING (orders_id)
WHERE orders_status <> 8
