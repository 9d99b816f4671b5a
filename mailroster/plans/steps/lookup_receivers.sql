-- uses: union_audiences
SELECT DISTINCT email, email IN (SELECT email FROM group_receivers WHERE group_id = 'g1') AS found
FROM union_audiences
WHERE trim(email, ' ') <> ''
