-- The decoded events that all other steps start from.
SELECT * FROM match_events
