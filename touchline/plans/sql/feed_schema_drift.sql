WITH RECURSIVE found (message_id, sent_at, path, value) AS (
    SELECT message_id, sent_at, '', sent FROM message_objects WHERE sent IS NOT NULL
    UNION ALL
    SELECT message_id, sent_at,
           found.path || CASE json_type(found.value) WHEN 'ARRAY' THEN '[]' ELSE '.' || inside.key END, inside.value
    FROM found, json_each(found.value) AS inside
    WHERE json_type(found.value) IN ('ARRAY', 'OBJECT')
)
SELECT found.path[2:] AS path,
       CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
            WHEN json_type(value) = 'DOUBLE' THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(*) AS occurrences, count(DISTINCT message_id) AS messages,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM found
WHERE found.path != ''
GROUP BY 1, 2
