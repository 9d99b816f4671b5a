-- uses: confirmed_subscribers, exclude_marketplace_accounts
SELECT DISTINCT customers_id, s.customers_email_address AS email,
       try_cast(strftime(customers_dob, '2023-%m-%d') AS DATE) AS birthday, (2023 - year(customers_dob))::INT AS age
FROM confirmed_subscribers s
JOIN exclude_marketplace_accounts USING (customers_id)
WHERE trim(s.customers_email_address, ' ') <> ''
  AND customers_dob < '2023-11-15'
  AND strftime(customers_dob, '%m-%d') BETWEEN '11-15' AND '12-14'
