WITH cells AS (
    SELECT column_name, raw, try(decode(raw)) AS utf8, regexp_extract_all(hex(raw), '..') AS bytes
    FROM shop_legacy_lines UNPIVOT (raw FOR column_name IN (
        customers_firstname, customers_lastname, customers_street_address, customers_city, customers_country,
        products_name
    ))
)
SELECT column_name,
       CASE WHEN coalesce(list_max(bytes), '00') < '80' THEN 'ascii' WHEN utf8 IS NOT NULL THEN 'utf8' ELSE 'latin1' END
           AS charset,
       coalesce(utf8, array_to_string(list_transform(bytes, lambda byte: chr(('0x' || byte)::INT)), '')) AS decoded,
       count(*) AS row_count
FROM cells
GROUP BY ALL
