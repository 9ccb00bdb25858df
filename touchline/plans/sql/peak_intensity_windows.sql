SELECT o.match_id, o.team, o.period, o.clock AS start_clock, count(*) AS events,
       count(*) FILTER (e.event_type = 'pass') AS passes, count(*) FILTER (e.event_type = 'shot') AS shots,
       count(*) FILTER (e.event_type = 'pressure') AS pressures
FROM current_events AS o
JOIN current_events AS e
  ON e.match_id = o.match_id AND e.team = o.team AND e.period = o.period AND e.clock - o.clock BETWEEN 0 AND 299
GROUP BY o.message_id, o.match_id, o.team, o.period, o.clock
QUALIFY row_number() OVER (PARTITION BY o.match_id, o.team ORDER BY count(*) DESC, o.period, o.clock) = 1
