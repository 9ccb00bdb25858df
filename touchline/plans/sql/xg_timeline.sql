WITH chances AS (
    SELECT *,
           row_number() OVER (PARTITION BY match_id
                              ORDER BY period, minute, second, event_index, message_id)::INT AS step
    FROM current_events
    WHERE event_type IN ('shot', 'own goal against')
)
SELECT c.match_id, c.step, c.event_id, c.team, c.minute,
       count(*) FILTER (so_far.goal AND so_far.team = c.team) AS goals_for,
       count(*) FILTER (so_far.goal AND so_far.team != c.team) AS goals_against,
       round(sum(so_far.xg_amount) FILTER (so_far.team = c.team), 3)::DOUBLE AS xg_for,
       round(coalesce(sum(so_far.xg_amount) FILTER (so_far.team != c.team), 0), 3)::DOUBLE AS xg_against
FROM chances AS c JOIN chances AS so_far ON so_far.match_id = c.match_id AND so_far.step <= c.step
GROUP BY ALL
