SELECT match_id, possession, team,
       first(play_pattern ORDER BY event_index, message_id) AS play_pattern,
       last(event_type ORDER BY event_index, message_id) AS last_type,
       count(*) AS events, count(*) FILTER (event_type = 'pass') AS passes,
              count(*) FILTER (event_type = 'shot') AS shots,
       first(x ORDER BY event_index, message_id) FILTER (x IS NOT NULL) AS start_x, max(x) AS max_x,
       max(coalesce(clock, 60 * minute)) - min(coalesce(clock, 60 * minute)) AS seconds,
       round(sum(xg_amount), 3)::DOUBLE AS xg
FROM current_events
WHERE possession IS NOT NULL AND team = possession_team
GROUP BY match_id, possession, team
