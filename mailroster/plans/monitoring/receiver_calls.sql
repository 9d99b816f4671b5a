-- Each lookup or write of a receiver once.
SELECT DISTINCT *, call_kind <> 'lookup' AS is_write,
       coalesce(call_kind <> 'lookup' AND http_status BETWEEN 200 AND 299, false) AS is_success
FROM service_calls
WHERE call_kind IN ('lookup', 'insert', 'update') AND email IS NOT NULL
