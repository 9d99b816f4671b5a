SELECT DISTINCT call_id, call_kind, http_status, coalesce(http_status BETWEEN 200 AND 299, false) AS ok,
       CASE WHEN ok THEN NULL
            WHEN json_type(try_cast(body AS JSON), '$.error.message') = 'VARCHAR'
            THEN try_cast(body AS JSON) ->> '$.error.message'
            ELSE body END AS error
FROM service_calls
