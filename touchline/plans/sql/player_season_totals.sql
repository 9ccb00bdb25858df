SELECT team, player, count(DISTINCT match_id) AS matches, count(*) AS events,
       count(*) FILTER (event_type IN ('pass', 'carry', 'dribble', 'shot')) AS offensive_events,
       count(*) FILTER (event_type IN ('pressure', 'ball recovery', 'interception', 'clearance', 'duel'))
           AS defensive_events,
       round(sum(xg_amount), 3)::DOUBLE AS xg_total, round(sum(value_amount), 3)::DOUBLE AS contribution,
       row_number() OVER (PARTITION BY team ORDER BY contribution DESC, player)::INT AS team_rank
FROM valued_events
WHERE player IS NOT NULL
GROUP BY team, player
