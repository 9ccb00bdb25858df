SELECT message_id, event_id, match_id, team, player, event_type, minute,
       coalesce(coach, 'unknown') AS coach,
       coalesce(tactical_style, 'unknown') AS tactical_style,
       coalesce(historical_context, 'unknown') AS historical_context,
       coalesce(position_group, 'unknown') AS position_group,
       coalesce(player_profile, 'unknown') AS player_profile
FROM clean_events LEFT JOIN team_lines USING (team) LEFT JOIN player_lines USING (team, player)
