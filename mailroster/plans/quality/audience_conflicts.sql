-- Unicode lower-cases a dotted capital I to two code points; DuckDB has to be told.
-- uses: union_audiences
WITH cells AS (
    SELECT email, audience, field, lower(replace(trim(raw, ' '), chr(304), 'i' || chr(775))) AS content
    FROM (
        SELECT email, audience, street, zip, country,
               if(audience = 'buyer', vorname, firstname) AS firstname,
               if(audience = 'buyer', nachname, lastname) AS lastname,
               if(audience = 'buyer', m__nnlich_weiblich, geschlecht) AS gender,
               if(audience = 'buyer', ort, city) AS city
        FROM union_audiences
    ) UNPIVOT (raw FOR field IN (firstname, lastname, gender, city, street, zip, country))
)
SELECT email, field, count(DISTINCT content) AS distinct_values,
       count(DISTINCT content) FILTER (audience = 'buyer') AS buyer_values,
       count(DISTINCT content) FILTER (audience = 'subscriber') AS subscriber_values,
       min(content) AS least_value, max(content) AS greatest_value
FROM cells
WHERE trim(email, ' ') <> '' AND content <> ''
GROUP BY email, field
HAVING distinct_values > 1
