-- uses: exclude_marketplace_accounts
SELECT a.customers_id, address_book_id, a.* EXCLUDE (customers_id, customers_default_address_id),
       b.* EXCLUDE (customers_id, address_book_id)
FROM exclude_marketplace_accounts a
JOIN shop_address_book b ON b.customers_id = a.customers_id AND address_book_id = customers_default_address_id
