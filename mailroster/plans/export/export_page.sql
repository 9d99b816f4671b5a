-- uses: representative_line, confirmed_subscribers
SELECT 'buyer' AS audience,
       row_number() OVER (ORDER BY date_purchased NULLS FIRST, customers_id NULLS FIRST) AS row_rank,
       customers_id, customers_email_address AS email, date_purchased AS dated
FROM representative_line
QUALIFY row_rank BETWEEN 101 AND 200
UNION ALL
SELECT 'subscriber',
       row_number() OVER (
           ORDER BY customers_email_address NULLS FIRST, customers_id NULLS FIRST, date_added NULLS FIRST
       ) AS row_rank,
       customers_id, customers_email_address, date_added
FROM confirmed_subscribers
QUALIFY row_rank BETWEEN 101 AND 200
