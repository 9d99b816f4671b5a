SELECT call_id, group_id, email, sent_at,
       CASE WHEN customers_email_address IS NULL THEN 'never'
            WHEN mail_status = 1 THEN 'confirmed'
            WHEN mail_status = 2 THEN 'unsubscribed'
            ELSE 'unconfirmed' END AS consent,
       date_added AS since,
       EXISTS (
           FROM erasure_requests r
           WHERE lower(trim(r.email, ' ')) = address AND coalesce(requested_at <= sent_at, true)
       ) AS after_erasure
FROM (
    SELECT DISTINCT call_id, group_id, email, sent_at, nullif(lower(trim(email, ' ')), '') AS address
    FROM service_calls
    WHERE call_kind IN ('insert', 'update') AND http_status BETWEEN 200 AND 299
)
LEFT JOIN shop_newsletter_recipients
       ON lower(trim(customers_email_address, ' ')) = address AND coalesce(date_added, '-infinity') <= sent_at
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY date_added DESC NULLS LAST, mail_status DESC NULLS LAST) = 1
