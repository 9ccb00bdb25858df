SELECT p.team, p.player, count(*) AS chances, count(*) FILTER (s.goal) AS goals, count(DISTINCT s.player) AS shooters,
       round(sum(s.xg_amount), 3)::DOUBLE AS xa
FROM current_events AS s JOIN current_events AS p ON p.match_id = s.match_id AND p.event_id = s.key_pass_id
WHERE s.event_type = 'shot' AND p.event_type = 'pass' AND p.player IS NOT NULL
GROUP BY ALL
