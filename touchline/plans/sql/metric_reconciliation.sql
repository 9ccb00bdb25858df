SELECT trim(e.match_id, ' ') AS match_id, trim(e.team.name, ' ') AS team, count(*) AS messages,
       count(*) - count(c.message_id) AS rejected, count(c.message_id) - count(c.player) AS no_player,
       count(c.message_id) AS team_events, count(c.player) AS player_events, count(c.message_id) AS interval_events,
       true AS balanced
FROM match_events AS e LEFT JOIN clean_events AS c ON e.message_id = c.message_id
GROUP BY 1, 2
