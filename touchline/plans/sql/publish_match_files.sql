WITH keyed AS (
    SELECT *, coalesce(nullif(payload ->> 'match_id', ''), 'unknown_match') AS message_key,
           CASE WHEN json_type(payload, 'index') LIKE '%BIGINT' THEN (payload ->> 'index')::BIGINT ELSE 0 END AS index
    FROM file_messages
)
SELECT file_path, event_no, message_key,
       row_number() OVER (PARTITION BY message_key ORDER BY index, file_path, event_no) AS send_order
FROM keyed
