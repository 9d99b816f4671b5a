-- uses: email_variant_duplicates
WITH members AS (
    SELECT *, row_number() OVER (ORDER BY registered NULLS FIRST, email) AS turn,
           row_number() OVER (ORDER BY active IS FALSE, registered NULLS FIRST, email) AS activation_turn
    FROM group_receivers
    JOIN email_variant_duplicates USING (group_id, email)
    WHERE address <> ''
),
scalars AS (
    SELECT group_id, survivor_email AS email, count(*) AS spellings, min(registered) AS registered,
           arg_max(activated, activation_turn) AS activated, arg_max(deactivated, activation_turn) AS deactivated,
           arg_max(active, activation_turn) AS active, arg_max(source, turn) AS source
    FROM members
    GROUP BY group_id, survivor_email
),
details AS (
    SELECT group_id, email, arg_max(COLUMNS(* EXCLUDE (group_id, email, turn)), turn)
    FROM (SELECT group_id, survivor_email AS email, turn, attributes.* FROM members)
    GROUP BY group_id, email
),
lists AS (
    SELECT group_id, survivor_email AS email, arg_max(orders, turn) FILTER (len(orders) > 0) AS items
    FROM members
    GROUP BY group_id, survivor_email
)
SELECT * EXCLUDE (items), coalesce(len(items), 0) AS item_count,
       items[1].order_id AS first_order_id, items[-1].order_id AS last_order_id
FROM scalars
JOIN details USING (group_id, email)
JOIN lists USING (group_id, email)
