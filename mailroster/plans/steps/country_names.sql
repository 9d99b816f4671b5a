SELECT * FROM shop_address_book LEFT JOIN shop_countries ON countries_id = entry_country_id
