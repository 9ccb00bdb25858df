SELECT message_id, trim(e.match_id, ' ') AS match_id,
       concat_ws(',',
                 CASE WHEN id IS NULL THEN 'no_id' END,
                 CASE WHEN e.match_id IS NULL THEN 'no_match' END,
                 CASE WHEN team.name IS NULL THEN 'no_team' END,
                 CASE WHEN type.name IS NULL THEN 'no_type' END,
                 CASE WHEN minute IS NULL THEN 'no_minute' END,
                 CASE WHEN minute < 0 OR minute > 130 THEN 'bad_minute' END) AS reasons
FROM match_events AS e ANTI JOIN clean_events USING (message_id)
