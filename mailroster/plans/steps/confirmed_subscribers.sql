SELECT * FROM shop_newsletter_recipients WHERE mail_status = 1
