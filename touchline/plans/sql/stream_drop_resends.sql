-- use message_events for decoded_events
SELECT DISTINCT match_id, event_id FROM clean_events
