-- uses: subscriber_export
SELECT customers_id, email AS customers_email_address, item_count, first_order_id, last_order_id FROM subscriber_export
