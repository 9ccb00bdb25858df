SELECT message_id, is_train, obv_total_net AS obv FROM split_events WHERE x + y + own_end[1] + own_end[2] IS NOT NULL
