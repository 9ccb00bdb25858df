SELECT message_id, is_train, completed_pass AS completed
FROM split_events
WHERE event_type = 'pass' AND x + y + own_end[1] + own_end[2] IS NOT NULL
