-- uses: confirmed_subscribers, non_canceled_orders
WITH members AS (
    SELECT customers_id, min(date_added) AS signed_up, date_trunc('month', signed_up)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM confirmed_subscribers
    WHERE customers_id <> 0 AND date_added IS NOT NULL
    GROUP BY customers_id
), purchases AS (
    SELECT customers_id, cohort, cohort_size, date_diff('month', cohort, date_purchased)::INT AS months_since,
           row_number() OVER (PARTITION BY customers_id ORDER BY date_purchased) = 1 AS is_first
    FROM members
    JOIN non_canceled_orders USING (customers_id)
    WHERE date_purchased >= signed_up
)
SELECT cohort, months_since, cohort_size, count(DISTINCT customers_id) AS buyers,
       count(*) FILTER (is_first) AS first_time_buyers, buyers / cohort_size AS buyer_share
FROM purchases
GROUP BY cohort, months_since, cohort_size
