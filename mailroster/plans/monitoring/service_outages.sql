WITH logged AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTE, sent_at) AS slot,
           http_status IS NULL OR http_status = 429 OR http_status >= 500 AS fault
    FROM service_calls
), bad AS (
    SELECT slot, slot - INTERVAL 5 MINUTE IS DISTINCT FROM lag(slot) OVER (ORDER BY slot) AS opens
    FROM logged
    GROUP BY slot
    HAVING avg(fault::INT) >= 0.5
)
SELECT outage_start, max(slot) + INTERVAL 5 MINUTE AS outage_end, count(*) AS calls, count(*) FILTER (fault) AS faults,
       count(DISTINCT (group_id, email)) FILTER (fault AND email IS NOT NULL) AS receivers_hit
FROM (SELECT slot, max(slot) FILTER (opens) OVER (ORDER BY slot) AS outage_start FROM bad)
JOIN logged USING (slot)
GROUP BY outage_start
