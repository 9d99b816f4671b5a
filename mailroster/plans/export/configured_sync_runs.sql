-- uses: union_audiences
WITH settings AS (
    SELECT settings_id, group_id, import_buyers = 'true' AS with_buyers,
           coalesce(import_subscribers, 'true') = 'true' AS with_subscribers,
           coalesce(nullif(canceled_order_status_id, ''), '8') AS canceled,
           CASE WHEN enabled IS DISTINCT FROM 'true' THEN 'disabled'
                WHEN coalesce(trim(group_id, ' '), '') = '' OR NOT regexp_full_match(canceled, '[0-9]{1,9}')
                THEN 'invalid' END AS refusal
    FROM sync_settings
), built AS (
    SELECT settings_id, audience, email, coalesce(trim(email, ' '), '') = '' AS blank,
           EXISTS (FROM group_receivers g WHERE g.group_id = s.group_id AND g.email = r.email) AS held,
           EXISTS (
               FROM shop_orders o WHERE o.customers_id = r.customers_id AND o.orders_status <> try_cast(canceled AS INT)
           ) AS buys
    FROM settings s
    JOIN union_audiences r ON CASE audience WHEN 'buyer' THEN with_buyers ELSE with_subscribers END
    WHERE refusal IS NULL
)
SELECT settings_id, group_id,
       coalesce(refusal, CASE WHEN count(audience) = 0 THEN 'no_data' WHEN bool_or(blank) THEN 'failed' ELSE 'ok' END)
           AS status,
       count(*) FILTER (audience = 'buyer') AS buyers,
       count(*) FILTER (audience = 'buyer' AND NOT buys) AS inactive_buyers,
       count(*) FILTER (audience = 'subscriber') AS subscribers,
       count(*) FILTER (blank) AS rejected,
       count(DISTINCT email) FILTER (NOT blank AND NOT held) AS inserted,
       count(DISTINCT email) FILTER (NOT blank AND held) AS updated
FROM settings
LEFT JOIN built USING (settings_id)
GROUP BY settings_id, group_id, refusal
