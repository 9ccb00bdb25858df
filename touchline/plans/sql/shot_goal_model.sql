SELECT message_id, is_train, goal AS is_goal FROM split_events WHERE event_type = 'shot' AND x + y IS NOT NULL
