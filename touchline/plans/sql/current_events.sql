-- The latest valid version of each event.
SELECT * FROM timed_events
QUALIFY row_number() OVER (PARTITION BY match_id, event_id ORDER BY sent_at DESC, message_id DESC) = 1
