-- use message_events for decoded_events
SELECT * FROM reenrich_event_store
