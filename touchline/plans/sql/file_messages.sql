-- The events of the valid files as messages.
SELECT row_number() OVER (ORDER BY file_path, position) AS message_id, NULL::TIMESTAMPTZ AS sent_at, file_path,
       row_number() OVER (PARTITION BY file_path ORDER BY position)::INT AS event_no,
       CASE WHEN NOT is_event THEN NULL
            WHEN json_exists(item, 'match_id') THEN item
            ELSE json_merge_patch(item, json_object('match_id', stem))::VARCHAR END AS payload
FROM file_items JOIN match_file_audit USING (file_path)
WHERE valid
