SELECT match_id, 2 AS section, rank AS line_no,
       format('- **{}**: {} eventos, {} pases, {}% acierto, {} tiros, {} goles, '
              || 'xG={}, {} recuperaciones, {} presiones, OBV={}.',
              team, total_events, passes, regexp_replace(pass_success_rate::VARCHAR, '\.0$', ''), shots, goals,
              xg_total::VARCHAR, ball_recoveries, pressures, obv_total_net::VARCHAR) AS line
FROM team_ranking
UNION ALL
SELECT match_id, 3, rank,
       format('- **{}** ({}, {}): {} eventos, {} pases, {} tiros, {} goles, xG={}, contribución={}.',
              player, team, coalesce(position, 'None'), participation_total, passes, shots, goals,
              xg_total::VARCHAR, game_contribution::VARCHAR)
FROM top_players
UNION ALL
SELECT match_id, 4, rank,
       format('- **{}**, minuto {}-{}: {} eventos, {} pases, {} tiros, {} recuperaciones, {} presiones, xG={}.',
              team, interval_start, interval_end, events, passes, shots, recoveries, pressures, xg::VARCHAR)
FROM top_intervals
WHERE rank <= 5
UNION ALL
SELECT match_id, 5, place,
       format('- {}: {} - {} #{}', coalesce(team, 'None'), coalesce(player, 'None'), coalesce(position, 'None'),
              coalesce(jersey_number::VARCHAR, 'None'))
FROM lineup_sheet SEMI JOIN team_measures USING (match_id)
WHERE place <= 22
