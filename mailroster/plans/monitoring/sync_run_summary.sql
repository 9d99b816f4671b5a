-- uses: receiver_calls
SELECT run_id, group_id, count(email) AS total,
       count(*) FILTER (is_success AND call_kind = 'insert') AS inserted,
       count(*) FILTER (is_success AND call_kind = 'update') AS updated,
       total - inserted - updated AS failed,
       CASE WHEN total = 0 THEN 'no_data' WHEN failed > 0 THEN 'failed' ELSE 'ok' END AS status, started, ended
FROM (SELECT run_id, group_id, min(sent_at) AS started, max(sent_at) AS ended FROM service_calls GROUP BY ALL)
LEFT JOIN (
    FROM receiver_calls
    QUALIFY row_number() OVER (PARTITION BY run_id, group_id, email ORDER BY sent_at DESC, call_id DESC) = 1
) USING (run_id, group_id)
GROUP BY run_id, group_id, started, ended
