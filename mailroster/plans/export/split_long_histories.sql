WITH RECURSIVE sized AS (
    SELECT customers_id, orders_id, count(*) AS size,
           row_number() OVER (PARTITION BY customers_id ORDER BY date_purchased NULLS FIRST, orders_id) AS place
    FROM shop_orders
    JOIN shop_orders_products USING (orders_id)
    WHERE customers_id <> 0
      AND customers_id IN (SELECT customers_id FROM shop_newsletter_recipients WHERE mail_status = 1)
    GROUP BY customers_id, orders_id, date_purchased
), packed AS (
    SELECT *, size AS filled, 1::BIGINT AS upload_no FROM sized WHERE place = 1
    UNION ALL
    SELECT s.*, if(p.filled + s.size <= 100, p.filled + s.size, s.size), p.upload_no + (p.filled + s.size > 100)::INT
    FROM packed p
    JOIN sized s ON s.customers_id = p.customers_id AND s.place = p.place + 1
)
SELECT customers_id, upload_no, count(*) AS order_count, sum(size)::BIGINT AS item_count,
       arg_min(orders_id, place) AS first_order_id, arg_max(orders_id, place) AS last_order_id
FROM packed
GROUP BY customers_id, upload_no
