SELECT match_id, team,
       avg(((pass_height = 'High') IS TRUE)::INT) FILTER (event_type = 'pass') AS high_share,
       avg(completed_pass::INT) FILTER (event_type = 'pass') AS completion_share,
       avg((event_type = 'pressure')::INT) AS pressure_share
FROM valued_events
GROUP BY match_id, team
HAVING count(*) FILTER (event_type = 'pass') >= 20
