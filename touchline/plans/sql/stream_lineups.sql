-- use message_events for decoded_events
SELECT * REPLACE (nullif(match_id, '') AS match_id, nullif(team, '') AS team) FROM lineup_entries
