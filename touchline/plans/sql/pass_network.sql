WITH links AS (
    SELECT match_id, team, player AS passer, pass_recipient AS recipient, count(*) AS attempts,
           count(*) FILTER (completed_pass) AS completed, avg(x) AS mean_x, avg(y) AS mean_y
    FROM current_events
    WHERE event_type = 'pass' AND player IS NOT NULL AND pass_recipient IS NOT NULL
    GROUP BY ALL
)
SELECT l.* EXCLUDE (mean_x, mean_y), coalesce(back.completed, 0) AS returned, l.mean_x, l.mean_y
FROM links AS l
LEFT JOIN links AS back
  ON back.match_id = l.match_id AND back.team = l.team AND back.passer = l.recipient AND back.recipient = l.passer
