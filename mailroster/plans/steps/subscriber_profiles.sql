-- uses: confirmed_subscribers, default_addresses
SELECT s.*, customers_gender, entry_company, entry_street_address, entry_postcode, entry_city, countries_name
FROM confirmed_subscribers s
LEFT JOIN default_addresses USING (customers_id)
LEFT JOIN shop_countries ON countries_id = entry_country_id
