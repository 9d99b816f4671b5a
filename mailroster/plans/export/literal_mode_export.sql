-- uses: buyer_export, subscriber_export
WITH garbled AS (
    SELECT customers_id, email, registered, zip,
           list_transform(
               [vorname, nachname, ort, street, country, product],
               lambda text: array_to_string(
                   list_transform(regexp_extract_all(hex(text), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
               )
           ) AS texts
    FROM buyer_export
)
SELECT 'buyer' AS audience, customers_id, email, registered,
       texts[1] AS nachname, texts[2] AS vorname, texts[3] AS ort, NULL AS firstname, NULL AS lastname,
       NULL::TEXT AS city, texts[4] AS street, zip, texts[5] AS country, texts[6] AS product, 1::BIGINT AS item_count
FROM garbled
UNION ALL
SELECT 'subscriber', customers_id, email, registered, NULL, NULL, NULL, firstname, lastname, NULL, NULL, NULL,
       country, NULL,
       CASE WHEN customers_id = 0
            THEN (SELECT count(*) FROM shop_orders o JOIN shop_orders_products USING (orders_id)
                  WHERE o.customers_id = 0)
            ELSE item_count END
FROM subscriber_export
