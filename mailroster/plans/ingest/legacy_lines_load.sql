WITH decoded AS (
    SELECT *, list_transform(
               [customers_firstname, customers_lastname, customers_street_address, customers_city,
                customers_country, products_name],
               lambda raw: array_to_string(
                   list_transform(regexp_extract_all(hex(raw), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
               )
           ) AS texts,
           try_strptime(date_purchased, '%Y-%m-%d %H:%M:%S') AS parsed
    FROM shop_legacy_lines
)
SELECT orders_id, customers_id, products_id, texts[1] AS firstname, texts[2] AS lastname, texts[3] AS street,
       texts[4] AS city, texts[5] AS country, texts[6] AS product,
       CASE WHEN year(parsed) >= 1 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = date_purchased
            THEN epoch(parsed)::BIGINT END AS purchased,
       CASE WHEN regexp_full_match(products_price, '-?[0-9]{1,11}(\.[0-9]{1,4})?')
            THEN products_price::DECIMAL(15, 4) END AS price,
       CASE WHEN regexp_full_match(products_quantity, '-?[0-9]{1,9}') THEN products_quantity::INT END AS amount,
       CASE WHEN orders_id IS NULL THEN 'no_order_id' WHEN coalesce(texts[6], '') = '' THEN 'no_product' END AS problem
FROM decoded
