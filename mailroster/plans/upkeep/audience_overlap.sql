-- uses: union_audiences
WITH members AS (
    SELECT audience, email FROM union_audiences WHERE trim(email, ' ') <> ''
    UNION
    SELECT 'stored', email FROM group_receivers WHERE group_id = 'g1' AND trim(email, ' ') <> ''
)
SELECT 'buyer' IN audiences AS is_buyer, 'subscriber' IN audiences AS is_subscriber,
       'stored' IN audiences AS is_stored, count(*) AS emails
FROM (SELECT list(audience) AS audiences FROM members GROUP BY email)
GROUP BY ALL
