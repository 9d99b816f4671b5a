SELECT * FROM shop_orders WHERE customers_email_address NOT ILIKE '%@marketplace.amazon.de%'
