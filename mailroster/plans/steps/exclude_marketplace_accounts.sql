SELECT * FROM shop_customers WHERE customers_id <> 0 AND customers_email_address NOT ILIKE '%@marketplace.amazon.de%'
