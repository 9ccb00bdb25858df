-- use file_messages for raw_messages
-- use message_events for decoded_events
SELECT match_id, sum(total_events)::BIGINT AS events, count(*) AS teams, sum(goals)::BIGINT AS goals,
       (SELECT count(*) FROM lineup_entries AS l WHERE l.match_id = m.match_id) AS lineup_rows,
       first(team ORDER BY total_events DESC, team) AS top_team, 'report_' || match_id || '.md' AS markdown_file
FROM team_measures AS m
WHERE match_id != ''
GROUP BY match_id
