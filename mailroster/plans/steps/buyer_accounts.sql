-- uses: representative_line, exclude_marketplace_accounts
SELECT customers_id, orders_id, customers_date_added, a.customers_gender, customers_dob
FROM representative_line
JOIN exclude_marketplace_accounts a USING (customers_id)
