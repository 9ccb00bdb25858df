WITH found AS (
    SELECT match_id, team, total_events, 'metrics' AS origin FROM team_measures
    UNION
    SELECT match_id, team, 0, 'lineup'
    FROM lineup_sheet ANTI JOIN team_measures USING (match_id, team)
    WHERE match_id IN (SELECT match_id FROM team_measures)
)
SELECT match_id, team, row_number() OVER (PARTITION BY match_id ORDER BY total_events DESC, team)::INT AS team_no,
       total_events, origin
FROM found
WHERE team != ''
