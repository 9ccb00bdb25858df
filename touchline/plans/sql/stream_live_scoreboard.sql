SELECT match_id, team, count(*) FILTER (goal) AS goals,
       (SELECT count(*) FROM current_events AS o
           WHERE o.match_id = e.match_id AND o.team != e.team AND goal) AS rival_goals,
       count(*) FILTER (event_type = 'shot') AS shots, round(sum(xg_amount), 3)::DOUBLE AS xg,
       (SELECT max(minute) FROM current_events AS o WHERE o.match_id = e.match_id) AS last_minute
FROM current_events AS e
GROUP BY match_id, team
