-- uses: shop_contacts
WITH RECURSIVE links AS (
    SELECT DISTINCT customers_id, nullif(address, '') AS address FROM shop_contacts WHERE customers_id <> 0
), reach AS (
    SELECT customers_id, customers_id AS reached FROM links
    UNION
    SELECT r.customers_id, b.customers_id
    FROM reach r
    JOIN links a ON a.customers_id = r.reached
    JOIN links b ON b.address = a.address
), clusters AS (
    SELECT customers_id, min(reached) AS cluster_id FROM reach GROUP BY customers_id
)
SELECT DISTINCT customers_id, cluster_id,
       count(DISTINCT customers_id) OVER (PARTITION BY cluster_id) AS cluster_customers,
       count(DISTINCT address) OVER (PARTITION BY cluster_id) AS cluster_addresses
FROM clusters
JOIN links USING (customers_id)
