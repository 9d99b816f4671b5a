WITH RECURSIVE repairs AS (
    SELECT group_id, email, attribute, stored_value, stored_value AS repaired_value, 0 AS rounds
    FROM (
        UNPIVOT (SELECT group_id, email, attributes.* FROM group_receivers)
        ON COLUMNS(* EXCLUDE (group_id, email)) INTO NAME attribute VALUE stored_value
    )
    UNION ALL
    SELECT group_id, email, attribute, stored_value,
           try(decode(unhex(array_to_string(
               list_transform(string_split(repaired_value, ''), lambda letter: printf('%02x', unicode(letter))), ''
           )))),
           rounds + 1
    FROM repairs
    WHERE regexp_full_match(repaired_value, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*')
)
SELECT *
FROM repairs
WHERE rounds > 0 AND repaired_value IS NOT NULL
QUALIFY rounds = max(rounds) OVER (PARTITION BY group_id, email, attribute)
