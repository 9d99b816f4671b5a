-- uses: non_canceled_orders
WITH members AS (
    SELECT orders_id, products_id, count(*) OVER (PARTITION BY products_id) AS baskets
    FROM non_canceled_orders
    JOIN shop_orders_products USING (orders_id)
    WHERE products_id IS NOT NULL
    GROUP BY orders_id, products_id
)
SELECT a.products_id,
       row_number() OVER (PARTITION BY a.products_id ORDER BY count(*) DESC, b.products_id)::INT AS pair_rank,
       b.products_id AS other_id, count(*) AS together, together / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT count(DISTINCT orders_id) FROM members)) AS lift
FROM members a
JOIN members b ON a.orders_id = b.orders_id AND a.products_id <> b.products_id
GROUP BY a.products_id, b.products_id, a.baskets, b.baskets
HAVING together >= 2
QUALIFY pair_rank <= 5
