SELECT group_id, email, lower(trim(email, ' ')) AS address, count(*) OVER spellings AS set_size,
       first(email ORDER BY registered NULLS LAST, email) OVER spellings AS survivor_email,
       email = survivor_email AS is_survivor, coalesce(bool_or(NOT active) OVER spellings, false) AS any_inactive
FROM group_receivers
WINDOW spellings AS (PARTITION BY group_id, lower(trim(email, ' ')))
QUALIFY set_size > 1
