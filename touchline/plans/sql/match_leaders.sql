WITH contenders (match_id, answer_type, team, player, interval_start, value) AS (
    SELECT match_id, 'top_team_by_total_events', team, NULL, NULL, total_events::DOUBLE FROM team_measures
    UNION ALL SELECT match_id, 'top_team_by_recoveries', team, NULL, NULL, ball_recoveries FROM team_measures
    UNION ALL SELECT match_id, 'top_team_by_xg', team, NULL, NULL, xg_total FROM team_measures
    UNION ALL SELECT match_id, 'top_team_by_pass_success', team, NULL, NULL, pass_success_rate FROM team_measures
    UNION ALL SELECT match_id, 'top_player_by_participation', team, player, NULL, participation_total
    FROM player_measures
    UNION ALL SELECT match_id, 'top_player_by_contribution', team, player, NULL, game_contribution FROM player_measures
    UNION ALL SELECT match_id, 'top_player_by_xg', team, player, NULL, xg_total FROM player_measures
    UNION ALL SELECT match_id, 'highest_intensity_interval', team, NULL, minute_interval_start, events_in_interval
              FROM backfill_intensity
)
SELECT * FROM contenders
QUALIFY row_number() OVER (PARTITION BY match_id, answer_type ORDER BY value DESC, player, team, interval_start) = 1
