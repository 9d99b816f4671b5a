-- uses: priced_purchases, confirmed_subscribers
SELECT (3 - grouping(audience) - grouping(country) - grouping(year))::INT AS depth, audience, country, year,
       count(*) AS order_count, count(DISTINCT nullif(customers_id, 0)) AS customers, sum(amount) AS revenue
FROM (
    SELECT customers_id, amount, lower(trim(coalesce(customers_country, ''), ' ')) AS country,
           coalesce(year(date_purchased), 0)::INT AS year,
           CASE WHEN coalesce(customers_id, 0) = 0 THEN 'guest'
                WHEN EXISTS (
                    FROM confirmed_subscribers s WHERE s.customers_id = p.customers_id AND date_added <= date_purchased
                ) THEN 'subscriber'
                ELSE 'customer' END AS audience
    FROM priced_purchases p
)
GROUP BY ROLLUP (audience, country, year)
HAVING count(*) > 0
