-- uses: collapse_receivers
SELECT group_id, email,
       CASE WHEN count(*) = 2 THEN 'update' WHEN max(turn) = 2 THEN 'insert' ELSE 'keep' END AS action,
       arg_max(COLUMNS(* EXCLUDE (group_id, email, item_count, first_order_id, last_order_id, turn)), turn),
       coalesce(arg_max(nullif(item_count, 0), turn), 0) AS item_count,
       arg_max(first_order_id, turn) AS first_order_id,
       arg_max(last_order_id, turn) AS last_order_id
FROM (
    SELECT 1 AS turn, * EXCLUDE (attributes, orders), attributes.*, len(orders) AS item_count,
           orders[1].order_id AS first_order_id, orders[-1].order_id AS last_order_id
    FROM group_receivers
    UNION ALL BY NAME
    SELECT 2 AS turn, 'g1' AS group_id, * EXCLUDE (buyer_rows, subscriber_rows)
    FROM collapse_receivers
)
GROUP BY group_id, email
