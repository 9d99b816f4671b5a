WITH dated AS (
    SELECT lower(trim(customers_email_address, ' ')) AS address, date_added, mail_status
    FROM shop_newsletter_recipients
    WHERE address <> '' AND date_added IS NOT NULL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date_added)), max(date_added), INTERVAL 1 MONTH))::DATE
               AS month
    FROM dated
), standings AS (
    SELECT month, address, last(coalesce(mail_status = 1, false) ORDER BY date_added, mail_status NULLS FIRST) AS is_in
    FROM months
    JOIN dated ON date_added < month + INTERVAL 1 MONTH
    GROUP BY month, address
)
SELECT month, count(*) FILTER (is_in) AS confirmed, count(*) FILTER (is_in AND NOT was_in) AS gained,
       count(*) FILTER (was_in AND NOT is_in) AS lost
FROM (SELECT *, lag(is_in, 1, false) OVER (PARTITION BY address ORDER BY month) AS was_in FROM standings)
GROUP BY month
