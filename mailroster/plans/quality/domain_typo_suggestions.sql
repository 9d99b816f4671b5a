-- uses: shop_contacts
WITH domains AS (
    SELECT split_part(address, '@', 2) AS domain, count(DISTINCT address) AS addresses
    FROM shop_contacts
    WHERE len(string_split(address, '@')) = 2 AND domain <> ''
    GROUP BY domain
), shortened AS (
    SELECT *, list_transform(range(length(domain)), lambda i: left(domain, i) || substr(domain, i + 2)) AS without_one
    FROM domains
)
SELECT a.domain, a.addresses, b.domain AS suggestion, b.addresses AS suggestion_addresses
FROM shortened a
JOIN shortened b ON b.addresses >= 10 * a.addresses
WHERE a.domain IN b.without_one
   OR b.domain IN a.without_one
   OR list_bool_or(list_transform(list_zip(a.without_one, b.without_one), lambda two: two[1] = two[2]))
QUALIFY row_number() OVER (PARTITION BY a.domain ORDER BY b.addresses DESC, b.domain) = 1
