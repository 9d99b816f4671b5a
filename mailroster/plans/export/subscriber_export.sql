-- uses: subscriber_profiles, subscriber_order_history
SELECT customers_id, customers_email_address AS email,
       floor(epoch(date_added))::BIGINT AS registered, registered AS activated, 'Demo' AS source,
       customers_firstname AS firstname, customers_lastname AS lastname, customers_gender AS geschlecht,
       entry_company AS company, entry_street_address AS street, entry_postcode AS zip, entry_city AS city,
       countries_name AS country, coalesce(items, 0) AS item_count, first_order_id, last_order_id
FROM subscriber_profiles
LEFT JOIN (
    SELECT customers_id, count(*) AS items,
           arg_min(order_id, position) AS first_order_id, arg_max(order_id, position) AS last_order_id
    FROM subscriber_order_history
    GROUP BY customers_id
) USING (customers_id)
