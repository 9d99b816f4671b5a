-- uses: merge_sequence
SELECT email,
       count(*) FILTER (audience = 'buyer') AS buyer_rows,
       count(*) FILTER (audience = 'subscriber') AS subscriber_rows,
       arg_max(
           COLUMNS(* EXCLUDE (audience, customers_id, email, item_count, first_order_id, last_order_id, turn)), turn
       ),
       coalesce(arg_max(nullif(item_count, 0), turn), 0) AS item_count,
       arg_max(first_order_id, turn) AS first_order_id,
       arg_max(last_order_id, turn) AS last_order_id
FROM merge_sequence
GROUP BY email
