SELECT match_id, team, location_zone AS zone, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY match_id, team) AS share, any_value(description) AS description
FROM clean_events LEFT JOIN glossary_lines ON kind = 'zone' AND looked_up = location_zone
GROUP BY match_id, team, location_zone
