-- uses: representative_line
SELECT date_purchased, customers_id, orders_id
FROM representative_line
ORDER BY date_purchased NULLS FIRST, customers_id NULLS FIRST
