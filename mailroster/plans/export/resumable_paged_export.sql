-- uses: subscriber_export
SELECT (place - 1) // 100 + 1 AS page, count(*) AS receivers, sum(item_count)::BIGINT AS item_total,
       first(email ORDER BY place) AS first_email, last(email ORDER BY place) AS last_email
FROM (
    SELECT *, row_number() OVER (ORDER BY email NULLS FIRST, customers_id NULLS FIRST, registered NULLS FIRST) AS place
    FROM subscriber_export
)
GROUP BY page
