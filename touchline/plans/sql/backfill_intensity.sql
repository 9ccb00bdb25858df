SELECT match_id, team, interval_start AS minute_interval_start, interval_start + 5 AS minute_interval_end,
       count(*) AS events_in_interval,
       count(*) FILTER (event_type = 'pass') AS passes_in_interval,
       count(*) FILTER (event_type = 'shot') AS shots_in_interval,
       count(*) FILTER (goal) AS goals_in_interval,
       count(*) FILTER (event_type = 'ball recovery') AS recoveries_in_interval,
       count(*) FILTER (event_type = 'pressure') AS pressures_in_interval,
       round(sum(xg_amount), 3)::DOUBLE AS xg_in_interval,
       round(sum(value_amount), 3)::DOUBLE AS interval_value
FROM valued_events
GROUP BY match_id, team, interval_start
