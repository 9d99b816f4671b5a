-- uses: representative_line, exclude_marketplace_accounts, buyer_activation
SELECT customers_id, o.customers_email_address AS email,
       floor(epoch(a.customers_date_added))::BIGINT AS registered, activated, deactivated, active, 'Demo' AS source,
       customers_firstname AS vorname, customers_lastname AS nachname, a.customers_gender AS m__nnlich_weiblich,
       strftime(customers_dob, '%Y-%m-%d') AS geburtsdatum, customers_street_address AS street,
       customers_postcode AS zip, customers_city AS ort, customers_country AS country, order_count,
       orders_id AS order_id, products_id AS product_id, products_name AS product, products_price AS price,
       'EUR' AS currency, products_quantity AS amount
FROM representative_line o
JOIN exclude_marketplace_accounts a USING (customers_id)
JOIN buyer_activation USING (customers_id)
