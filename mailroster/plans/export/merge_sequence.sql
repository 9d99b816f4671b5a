-- The receivers that have an email, each with its turn in the merge.
-- uses: union_audiences
SELECT *, row_number() OVER (
           PARTITION BY email
           ORDER BY audience, registered NULLS FIRST, customers_id NULLS FIRST,
                    firstname NULLS FIRST, lastname NULLS FIRST
       ) AS turn
FROM union_audiences
WHERE trim(email, ' ') <> ''
