-- uses: shop_contacts
SELECT email, uses,
       CASE WHEN trimmed = '' THEN 'blank'
            WHEN len(sides) <> 2 THEN 'bad_at'
            WHEN NOT regexp_full_match(sides[1], '[A-Za-z0-9_+-]+(\.[A-Za-z0-9_+-]+)*') THEN 'bad_local'
            WHEN NOT regexp_full_match(sides[2], '[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') THEN 'bad_domain'
            WHEN email ILIKE '%@marketplace.amazon.de%' THEN 'marketplace'
            ELSE 'valid' END AS verdict,
       CASE WHEN verdict IN ('marketplace', 'valid') THEN lower(trimmed) END AS address
FROM (
    SELECT email, count(*) AS uses, trim(email, ' ') AS trimmed, string_split(trimmed, '@') AS sides
    FROM shop_contacts
    WHERE email IS NOT NULL
    GROUP BY email
)
