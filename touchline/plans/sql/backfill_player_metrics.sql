SELECT match_id, team, player, position,
       coalesce(position_group, 'unknown') AS position_group, coalesce(player_profile, 'unknown') AS player_profile,
       m.* EXCLUDE (match_id, team, player, position)
FROM player_measures AS m LEFT JOIN player_lines USING (team, player)
