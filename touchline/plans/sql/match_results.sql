-- Each match with exactly two teams, once from either side.
WITH sides AS (
    SELECT match_id, team, count(*) FILTER (goal) AS goals, sum(xg_amount) AS xg,
           count(*) FILTER (event_type = 'own goal against') AS own_goals,
           last(formation ORDER BY message_id) FILTER (event_type = 'starting xi') AS formation
    FROM current_events
    GROUP BY match_id, team
    QUALIFY count(*) OVER (PARTITION BY match_id) = 2
)
SELECT own.*, other.team AS rival, other.goals AS rival_goals, other.xg AS rival_xg, other.formation AS rival_formation,
       other.own_goals AS rival_own_goals
FROM sides AS own JOIN sides AS other ON own.match_id = other.match_id AND own.team != other.team
