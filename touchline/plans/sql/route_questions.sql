SELECT DISTINCT question_id,
       CASE WHEN regexp_matches(lower(question), 'recuper|recovery') THEN 'top_team_by_recoveries'
            WHEN regexp_matches(lower(question), 'particip|intervino') THEN 'top_player_by_participation'
            WHEN regexp_matches(lower(question), 'contrib|obv|destacado') THEN 'top_player_by_contribution'
            WHEN regexp_matches(lower(question), 'xg|expected') THEN 'top_team_by_xg'
            WHEN regexp_matches(lower(question), 'pase|pass') THEN 'top_team_by_pass_success'
            WHEN regexp_matches(lower(question), 'intens|tramo|interval') THEN 'highest_intensity_interval'
            WHEN regexp_matches(lower(question), 'tiro|shot') THEN 'total_shots'
            WHEN regexp_matches(lower(question), 'falta|foul') THEN 'total_fouls_committed'
            WHEN regexp_matches(lower(question), 'gol|goal') THEN 'total_goals'
            WHEN regexp_matches(lower(question), 'alineacion|lineup|starting') THEN 'lineups'
            ELSE 'full_match_summary' END AS answer_type
FROM match_questions
