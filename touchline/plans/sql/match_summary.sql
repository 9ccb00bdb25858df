WITH leading_names AS (
    SELECT match_id,
           any_value(team) FILTER (answer_type = 'top_team_by_total_events') AS top_team_by_total_events,
           any_value(team) FILTER (answer_type = 'top_team_by_recoveries') AS top_team_by_recoveries,
           any_value(team) FILTER (answer_type = 'top_team_by_xg') AS top_team_by_xg,
           any_value(team) FILTER (answer_type = 'top_team_by_pass_success') AS top_team_by_pass_success,
           any_value(player) FILTER (answer_type = 'top_player_by_participation') AS top_player_by_participation,
           any_value(player) FILTER (answer_type = 'top_player_by_contribution') AS top_player_by_contribution,
           any_value(player) FILTER (answer_type = 'top_player_by_xg') AS top_player_by_xg,
           any_value(team) FILTER (answer_type = 'highest_intensity_interval') AS busiest_team,
           any_value(interval_start) AS busiest_minute
    FROM match_leaders
    GROUP BY match_id
)
SELECT match_id, 'ok' AS status, events, passes, shots, goals, xg_total, leading_names.* EXCLUDE (match_id)
FROM match_totals JOIN leading_names USING (match_id)
WHERE scope = 'match'
UNION ALL BY NAME
SELECT DISTINCT match_id, 'no_metrics_found' AS status
FROM match_questions ANTI JOIN team_measures USING (match_id)
WHERE match_id != ''
