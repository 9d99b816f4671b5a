-- Berlin is two hours ahead of UTC from the last Sunday of March to the last of October, else one hour.
WITH times AS (
    SELECT 'account' AS origin, customers_id AS source_id, customers_date_added AS local_time FROM shop_customers
    UNION ALL SELECT 'subscription', customers_id, date_added FROM shop_newsletter_recipients
    UNION ALL SELECT 'order', orders_id, date_purchased FROM shop_orders
), changes AS (
    SELECT *, make_date(year(local_time), 3, 31) AS march, make_date(year(local_time), 10, 31) AS october,
           march - dayofweek(march)::INT + INTERVAL 2 HOUR AS skipped_hour,
           october - dayofweek(october)::INT + INTERVAL 2 HOUR AS repeated_hour,
           date_trunc('hour', local_time) AS own_hour
    FROM times
)
SELECT origin, source_id, local_time,
       floor(epoch(local_time))::BIGINT - if(own_hour > skipped_hour AND own_hour <= repeated_hour, 7200, 3600)
           AS epoch_seconds,
       CASE own_hour WHEN skipped_hour THEN 'skipped' WHEN repeated_hour THEN 'repeated' WHEN own_hour THEN 'normal' END
           AS clock
FROM changes
