SELECT *
FROM shop_orders
JOIN shop_orders_products USING (orders_id)
QUALIFY row_number() OVER (
    PARTITION BY customers_id
    ORDER BY date_purchased NULLS FIRST, orders_id, products_id NULLS FIRST, products_name NULLS FIRST,
             products_price NULLS FIRST, products_quantity NULLS FIRST
) = 1
