-- uses: representative_line
SELECT row_number() OVER (ORDER BY date_purchased NULLS FIRST, customers_id NULLS FIRST) AS row_rank,
       (row_rank - 1) // 100 + 1 AS batch_id, customers_id, orders_id AS order_id, date_purchased
FROM representative_line
