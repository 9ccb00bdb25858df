SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY participation_total DESC, player, team, position)::INT AS rank,
       team, player, position, participation_total, passes, shots, goals, xg_total, game_contribution
FROM player_measures
QUALIFY rank <= 10
