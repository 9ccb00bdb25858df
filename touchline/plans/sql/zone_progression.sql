SELECT team, event_type, location_zone AS from_zone,
       CASE WHEN end_x IS NULL THEN 'unknown' WHEN end_x < 40 THEN 'defensive_third' WHEN end_x < 80 THEN 'middle_third'
            ELSE 'final_third' END AS to_zone,
       count(*) AS moves, count(*) FILTER (event_type = 'carry' OR completed_pass) AS completed,
       round(sum(obv_amount), 3)::DOUBLE AS obv
FROM valued_events
WHERE event_type IN ('pass', 'carry')
GROUP BY ALL
