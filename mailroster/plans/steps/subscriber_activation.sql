-- uses: confirmed_subscribers
SELECT customers_id, customers_email_address, date_added, floor(epoch(date_added))::BIGINT AS registered,
       registered AS activated
FROM confirmed_subscribers
