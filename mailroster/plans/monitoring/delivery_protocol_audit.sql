-- uses: receiver_calls
WITH judged AS (
    SELECT *, CASE WHEN is_write THEN NULL
                   WHEN http_status = 404 THEN 'absent'
                   WHEN http_status BETWEEN 200 AND 299 THEN if(coalesce(body, '') = '', 'absent', 'found')
                   ELSE 'failed' END AS says
    FROM receiver_calls
), sequenced AS (
    SELECT *, lag(says) OVER handling AS said, lead(is_write, 1, false) OVER handling AS write_follows
    FROM judged
    WINDOW handling AS (PARTITION BY run_id, group_id, email ORDER BY sent_at, call_id)
)
SELECT call_id, run_id, group_id, email, call_kind, http_status,
       CASE WHEN NOT is_write THEN if(says <> 'failed' AND NOT write_follows, 'lookup_without_write', NULL)
            WHEN said IS NULL THEN 'write_without_lookup'
            WHEN said = 'failed' THEN 'write_after_failed_lookup'
            WHEN (said = 'found') = (call_kind = 'insert') THEN 'wrong_write' END AS finding
FROM sequenced
WHERE finding IS NOT NULL
