SELECT team, event_type, count(*) AS events, count(DISTINCT match_id) AS matches,
       count(line_no) > 0 AS catalogued, any_value(description) AS description
FROM clean_events LEFT JOIN glossary_lines ON kind = 'event_type' AND looked_up = event_type
GROUP BY team, event_type
