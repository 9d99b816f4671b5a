-- uses: collapse_receivers, merge_sequence, buyer_export, subscriber_order_history
WITH lists AS (
    SELECT 'buyer' AS audience, customers_id,
           [struct_pack(order_id, product_id, product, price, currency, amount, source)] AS items
    FROM buyer_export
    UNION ALL
    SELECT 'subscriber', customers_id,
           list(struct_pack(order_id, product_id, product, price, currency, amount, source) ORDER BY position)
    FROM subscriber_order_history
    GROUP BY customers_id
), exported AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (
                   buyer_rows, subscriber_rows, activated, deactivated, item_count, first_order_id, last_order_id
               ))::TEXT
        FROM collapse_receivers
    ) ON COLUMNS(* EXCLUDE email) INTO NAME field VALUE content
    UNION ALL
    SELECT email, 'orders', to_json(arg_max(items, turn))::TEXT
    FROM merge_sequence
    JOIN lists USING (audience, customers_id)
    GROUP BY email
), held AS (
    SELECT email, registered::TEXT AS registered, active::TEXT AS active, source, attributes.*,
           to_json(orders)::TEXT AS orders
    FROM group_receivers
    WHERE group_id = 'g1'
), differences AS (
    SELECT email, string_agg(field, ',' ORDER BY field) AS fields
    FROM (FROM exported EXCEPT FROM (UNPIVOT held ON COLUMNS(* EXCLUDE email)))
    GROUP BY email
)
SELECT c.email,
       CASE WHEN h.email IS NULL THEN 'new' WHEN fields IS NULL THEN 'same' ELSE 'changed' END AS change,
       CASE WHEN h.email IS NOT NULL THEN coalesce(fields, '') END AS changed_fields
FROM collapse_receivers c
LEFT JOIN held h ON h.email = c.email
LEFT JOIN differences d ON d.email = c.email
