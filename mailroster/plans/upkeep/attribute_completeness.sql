WITH frequencies AS (
    SELECT group_id, attribute, content, coalesce(trim(content, ' ') <> '', false) AS is_filled, count(*) AS uses
    FROM (SELECT group_id, attributes.* FROM group_receivers)
    UNPIVOT INCLUDE NULLS (content FOR attribute IN (* EXCLUDE group_id))
    GROUP BY ALL
)
SELECT group_id, attribute, sum(uses)::BIGINT AS receivers, sum(uses * is_filled::INT)::BIGINT AS filled,
       filled / receivers AS fill_rate, count(*) FILTER (is_filled) AS distinct_values,
       first(content ORDER BY uses DESC, content) FILTER (is_filled) AS top_value,
       max(uses * is_filled::INT) AS top_count
FROM frequencies
GROUP BY group_id, attribute
