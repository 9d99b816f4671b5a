-- Recency, frequency and spend of every account holder who bought.
-- uses: priced_purchases
SELECT customers_id, (DATE '2023-11-14' - max(date_purchased)::DATE)::INT AS recency_days, count(*) AS frequency,
       sum(amount) AS spend
FROM priced_purchases
WHERE customers_id <> 0 AND date_purchased < '2023-11-15'
GROUP BY customers_id
