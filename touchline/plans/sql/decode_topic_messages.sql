SELECT message_id, is_object, id AS event_id, match_id, index AS event_index, minute,
       type.name AS type_name, team.name AS team_name, player.name AS player_name,
       location[1] AS x, location[2] AS y, shot.xg AS shot_xg, obv_total_net, len(tactics.lineup)::INT AS lineup_size
FROM message_events
