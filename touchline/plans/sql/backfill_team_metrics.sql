SELECT match_id, team, coalesce(coach, 'unknown') AS coach, coalesce(tactical_style, 'unknown') AS tactical_style,
       m.* EXCLUDE (match_id, team)
FROM team_measures AS m LEFT JOIN team_lines USING (team)
