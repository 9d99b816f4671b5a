-- uses: receiver_calls
SELECT group_id, email, last(call_id ORDER BY place) AS last_call_id, last(call_kind ORDER BY place) AS last_kind,
       last(http_status ORDER BY place) AS last_status, max(sent_at) FILTER (is_success) AS last_success_at,
       count(*) FILTER (is_write AND NOT success_follows) AS failed_writes,
       last_kind = 'lookup' OR last_status IS NULL OR last_status IN (401, 409, 429) OR last_status >= 500 AS retryable
FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, email ORDER BY sent_at, call_id) AS place,
           bool_or(is_success) OVER (PARTITION BY group_id, email ORDER BY sent_at DESC, call_id DESC)
               AS success_follows
    FROM receiver_calls
)
GROUP BY group_id, email
HAVING NOT last(is_success ORDER BY place)
